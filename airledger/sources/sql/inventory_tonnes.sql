-- The country inventory with each quantity in tonnes; null for an unknown unit.
SELECT *, emissions_quantity * CASE coalesce(lower(trim(emissions_quantity_units, ' ')), 't')
        WHEN 't' THEN 1 WHEN 'tonnes' THEN 1 WHEN 'kt' THEN 1000 WHEN 'mt' THEN 1000000
    END AS tonnes
FROM {{ sources.sector_country }}
