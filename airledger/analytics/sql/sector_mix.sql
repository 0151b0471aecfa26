SELECT country_name, emission_year, split_part(measure, '_', 1) AS sector, emission_tonnes,
    100 * emission_tonnes / nullif(total * 1000000, 0) AS share_pct
FROM (UNPIVOT {{ analytics.facts }} ON COLUMNS('_emission_tonnes') INTO NAME measure VALUE emission_tonnes)
