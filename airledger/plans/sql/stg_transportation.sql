SELECT * EXCLUDE (owner_count, entity_types)
FROM {{ plans.inventory_rows }} NATURAL LEFT JOIN {{ plans.facility_figures }}
WHERE sector = 'transportation'
