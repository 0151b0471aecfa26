WITH totals AS (
    SELECT country_name, emission_year, max(emissions_mtco2) AS total_emissions_mtco2
    FROM {{ plans.stg_national_totals }}
    GROUP BY ALL
), context AS (
    SELECT * RENAME (observation_year AS emission_year) FROM {{ plans.stg_indicator_context }}
), reported AS (
    SELECT iso3, observation_year AS emission_year, max(co2_kt) AS wb_co2_kt, max(co2_per_capita) AS co2_per_capita
    FROM {{ plans.stg_indicator_emissions }}
    GROUP BY ALL
), tonnes AS (
    SELECT iso3_country AS iso3, emission_year,
        sum(emissions_quantity) FILTER (sector = 'agriculture') AS agriculture_emission_tonnes,
        sum(emissions_quantity) FILTER (sector = 'buildings') AS buildings_emission_tonnes,
        sum(emissions_quantity) FILTER (sector = 'power') AS power_emission_tonnes,
        sum(emissions_quantity) FILTER (sector = 'transportation') AS transportation_emission_tonnes,
        sum(emissions_quantity) FILTER (sector = 'waste') AS waste_emission_tonnes
    FROM {{ sources.sector_country }}
    WHERE gas = 'co2'
    GROUP BY ALL
), counts AS (
    SELECT facility.iso3_country AS iso3, year(start_time)::INT AS emission_year, sector,
        count(DISTINCT source_id) AS facilities, count(DISTINCT facility.source_name) AS names,
        count(DISTINCT stake.parent_name) AS owners
    FROM sector_sources AS facility LEFT JOIN sector_ownership AS stake USING (sector, source_id)
    WHERE facility.gas = 'co2'
    GROUP BY ALL
), farms AS (
    SELECT iso3_country AS iso3, count(DISTINCT source_name) AS agriculture_facility_count
    FROM sector_ownership
    WHERE sector = 'agriculture'
    GROUP BY ALL
)
SELECT country_name, iso3, emission_year, region_name, income_level, population, gdp_usd, renewable_pct,
    total_emissions_mtco2, wb_co2_kt, co2_per_capita, agriculture_emission_tonnes, agriculture_facility_count,
    power_emission_tonnes, p.facilities AS power_facility_count, p.owners AS power_owner_count,
    transportation_emission_tonnes, t.facilities AS transportation_facility_count,
    t.names AS transportation_operator_count, waste_emission_tonnes, w.facilities AS waste_facility_count,
    buildings_emission_tonnes
FROM totals
LEFT JOIN context USING (country_name, emission_year)
LEFT JOIN reported USING (iso3, emission_year)
LEFT JOIN tonnes USING (iso3, emission_year)
LEFT JOIN (FROM counts WHERE sector = 'power') AS p USING (iso3, emission_year)
LEFT JOIN (FROM counts WHERE sector = 'transportation') AS t USING (iso3, emission_year)
LEFT JOIN (FROM counts WHERE sector = 'waste') AS w USING (iso3, emission_year)
LEFT JOIN farms USING (iso3)
