WITH keys(model_name, key) AS (
    SELECT 'stg_national_totals', [country_name, emission_year::TEXT] FROM {{ plans.stg_national_totals }}
    UNION ALL SELECT 'stg_indicator_emissions', [iso3, observation_year::TEXT] FROM {{ plans.stg_indicator_emissions }}
    UNION ALL SELECT 'stg_indicator_context', [iso3, observation_year::TEXT] FROM {{ plans.stg_indicator_context }}
    UNION ALL SELECT 'stg_' || sector, [iso3, subsector, gas, emission_year::TEXT] FROM {{ plans.sector_inventory }}
    UNION ALL SELECT 'fct_emissions_by_country', [country_name, emission_year::TEXT]
    FROM {{ plans.fct_emissions_by_country }}
    UNION ALL SELECT 'fct_country_year', [country_name, emission_year::TEXT] FROM {{ plans.fct_country_year }}
), key_counts AS (
    SELECT model_name, list_count(key) < len(key) AS has_null, count(*) AS occurrences
    FROM keys
    GROUP BY model_name, key
), models AS (
    SELECT unnest([
        'stg_national_totals', 'stg_indicator_emissions', 'stg_indicator_context', 'stg_agriculture', 'stg_buildings',
        'stg_power', 'stg_transportation', 'stg_waste', 'fct_emissions_by_country', 'fct_country_year'
    ]) AS model_name
)
SELECT model_name, if(starts_with(model_name, 'stg_'), 'view', 'table') AS materialization,
    coalesce(sum(occurrences), 0)::BIGINT AS row_count,
    coalesce(sum(occurrences) FILTER (has_null), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (NOT has_null AND occurrences > 1) AS repeated_keys,
    null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM models LEFT JOIN key_counts USING (model_name)
GROUP BY model_name
