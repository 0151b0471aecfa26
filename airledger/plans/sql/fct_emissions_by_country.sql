WITH inventory AS {{ plans.sector_inventory }}
SELECT total.country_name, iso3, emission_year, context.region_name, context.income_level, population, gdp_usd,
    renewable_pct, emissions_mtco2 AS total_emissions_mtco2, co2_kt AS wb_co2_kt, co2_per_capita,
    a.emission_tonnes AS agriculture_emission_tonnes, a.facility_count AS agriculture_facility_count,
    p.emission_tonnes AS power_emission_tonnes, p.facility_count AS power_facility_count,
    p.owner_count AS power_owner_count,
    t.emission_tonnes AS transportation_emission_tonnes, t.facility_count AS transportation_facility_count,
    t.operator_count AS transportation_operator_count,
    w.emission_tonnes AS waste_emission_tonnes, w.facility_count AS waste_facility_count,
    b.emission_tonnes AS buildings_emission_tonnes
FROM {{ plans.stg_national_totals }} AS total
LEFT JOIN (SELECT *, observation_year AS emission_year FROM {{ plans.stg_indicator_context }}) AS context
    USING (country_name, emission_year)
LEFT JOIN (SELECT *, observation_year AS emission_year FROM {{ plans.stg_indicator_emissions }})
    USING (iso3, emission_year)
LEFT JOIN (FROM inventory WHERE sector = 'agriculture') AS a USING (iso3, emission_year)
LEFT JOIN (FROM inventory WHERE sector = 'power') AS p USING (iso3, emission_year)
LEFT JOIN (FROM inventory WHERE sector = 'transportation') AS t USING (iso3, emission_year)
LEFT JOIN (FROM inventory WHERE sector = 'waste') AS w USING (iso3, emission_year)
LEFT JOIN (FROM inventory WHERE sector = 'buildings') AS b USING (iso3, emission_year)
