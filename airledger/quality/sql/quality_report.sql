WITH measures(table_name, column_name, cells) AS (
    SELECT 'national_totals', 'emissions_mtco2', list(emissions_mtco2) FROM national_totals
    UNION ALL SELECT 'indicator_emissions', 'co2_kt', list(co2_kt) FROM indicator_emissions
    UNION ALL SELECT 'indicator_emissions', 'co2_per_capita', list(co2_per_capita) FROM indicator_emissions
    UNION ALL SELECT 'indicator_emissions', 'methane_kt', list(methane_kt) FROM indicator_emissions
    UNION ALL SELECT 'indicator_emissions', 'nitrous_oxide_kt', list(nitrous_oxide_kt) FROM indicator_emissions
    UNION ALL SELECT 'indicator_context', 'gdp_usd', list(gdp_usd) FROM indicator_context
    UNION ALL SELECT 'indicator_context', 'population', list(population) FROM indicator_context
    UNION ALL SELECT 'indicator_context', 'energy_use_pc', list(energy_use_pc) FROM indicator_context
    UNION ALL SELECT 'indicator_context', 'renewable_pct', list(renewable_pct) FROM indicator_context
    UNION ALL SELECT 'sector_country', 'emissions_quantity', list(emissions_quantity) FROM sector_country
    UNION ALL SELECT 'sector_sources', 'emissions_quantity', list(emissions_quantity) FROM sector_sources
    UNION ALL SELECT 'sector_sources', 'activity', list(activity) FROM sector_sources
    UNION ALL SELECT 'sector_sources', 'capacity', list(capacity) FROM sector_sources
    UNION ALL SELECT 'sector_ownership', 'overall_share_percent', list(overall_share_percent) FROM sector_ownership
)
SELECT table_name, column_name, row_count, null_count, negative_count,
    null_count / nullif(row_count, 0) AS null_rate, negative_count = 0 AND 20 * null_count <= row_count AS passed
FROM (
    SELECT table_name, column_name, coalesce(len(cells), 0) AS row_count,
        coalesce(len([x FOR x IN cells IF x IS NULL OR isnan(x)]), 0) AS null_count,
        coalesce(len([x FOR x IN cells IF x < 0]), 0) AS negative_count
    FROM measures
)
