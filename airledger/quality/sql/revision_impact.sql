WITH reports AS (
    SELECT sector, gas, emission_year,
        first(emissions_quantity ORDER BY modified_date, emissions_quantity DESC) AS published,
        first(emissions_quantity ORDER BY modified_date DESC, emissions_quantity DESC) - published AS revision
    FROM {{ sources.sector_sources }}
    WHERE COLUMNS(['source_id', 'gas', 'start_time', 'modified_date', 'emissions_quantity']) IS NOT NULL
    GROUP BY sector, gas, emission_year, source_id, start_time
)
SELECT sector, gas, emission_year, count(*) AS report_count, count(*) FILTER (revision > 0) AS raised_count,
    count(*) FILTER (revision < 0) AS lowered_count, sum(published) AS first_tonnes, sum(revision) AS revision_tonnes,
    100 * sum(revision) / nullif(sum(published), 0) AS revision_pct
FROM reports
GROUP BY ALL
