SELECT emission_year,
    (row_number() OVER (PARTITION BY emission_year ORDER BY renewable_pct DESC NULLS LAST, country_name))::INT
        AS position,
    country_name, renewable_pct
FROM {{ analytics.facts }}
WHERE income_level = 'Low income'
