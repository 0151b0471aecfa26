-- The five sector models, stacked.
SELECT * RENAME (iso3_country AS iso3, country_emission_tonnes AS emission_tonnes)
FROM (
    FROM {{ plans.stg_power }}
    UNION ALL BY NAME FROM {{ plans.stg_transportation }}
    UNION ALL BY NAME FROM {{ plans.stg_waste }}
)
UNION ALL BY NAME FROM {{ plans.stg_agriculture }}
UNION ALL BY NAME FROM {{ plans.stg_buildings }}
