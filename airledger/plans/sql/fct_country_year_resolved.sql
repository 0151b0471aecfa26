-- The facts, with the respelled totals standing in for the stored ones.
WITH spellings AS (
    SELECT resolved.country, first(context.country ORDER BY context.year DESC, context.country) AS known_as
    FROM {{ plans.resolve_countries }} AS resolved JOIN indicator_context AS context ON iso3_code = iso3
    WHERE iso3 <> '' AND resolved.country NOT IN (SELECT country FROM indicator_context)
    GROUP BY ALL
), respelled AS (
    SELECT year, coalesce(known_as, country) AS country, emissions_mtco2
    FROM national_totals LEFT JOIN spellings USING (country)
)
FROM (WITH national_totals AS (FROM respelled) FROM {{ plans.fct_country_year }})
