SELECT country_name, emission_year, waste_emission_tonnes, waste_facility_count,
    waste_emission_tonnes / waste_facility_count AS tonnes_per_facility,
    CASE
        WHEN count(DISTINCT waste_emission_tonnes) OVER peers > 1
            AND count(DISTINCT waste_facility_count) OVER peers > 1
        THEN corr(waste_emission_tonnes, waste_facility_count) OVER peers
    END AS year_correlation
FROM {{ analytics.facts }}
WHERE waste_emission_tonnes IS NOT NULL AND waste_facility_count > 0
WINDOW peers AS (PARTITION BY emission_year)
