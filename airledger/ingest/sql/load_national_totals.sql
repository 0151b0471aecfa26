WITH total_cells AS (
    SELECT path, line_no, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
    FROM {{ sources.csv_cells }}
    WHERE starts_with(path, 'totals/')
), numbers AS (
    SELECT path, line_no, place, try_cast(cell AS DOUBLE) AS number
    FROM total_cells
    WHERE line_no > 2 AND regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(number)
)
SELECT try_cast(trunc(years.number) AS INT) AS year, names.cell AS country, totals.number AS emissions_mtco2
FROM numbers AS totals
JOIN numbers AS years ON years.path = totals.path AND years.line_no = totals.line_no AND years.place = 1
JOIN total_cells AS names ON names.path = totals.path AND names.place = totals.place AND names.line_no = 2
WHERE totals.place > 1 AND names.cell <> '' AND year IS NOT NULL
