SELECT * EXCLUDE (operator_count)
FROM {{ plans.inventory_rows }} NATURAL LEFT JOIN {{ plans.facility_figures }}
WHERE sector = 'power'
