WITH spellings AS (
    SELECT country, count(*) AS row_count FROM national_totals WHERE country IS NOT NULL GROUP BY ALL
), matches AS (
    SELECT country, row_count, count(DISTINCT iso3_code) AS code_count, any_value(iso3_code) AS code
    FROM spellings LEFT JOIN country_aliases ON lower(trim(country, ' ')) = lower(trim(alias_name, ' '))
    GROUP BY ALL
)
SELECT country, CASE WHEN code_count = 1 THEN code END AS iso3,
    CASE code_count WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status, code_count, row_count
FROM matches
