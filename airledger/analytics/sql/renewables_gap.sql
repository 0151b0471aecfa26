WITH years AS (
    SELECT emission_year, avg(renewable_pct) FILTER (income_level = 'High income') AS high_income_pct,
        avg(renewable_pct) FILTER (income_level = 'Low income') AS low_income_pct,
        high_income_pct - low_income_pct AS gap
    FROM {{ analytics.facts }}
    WHERE renewable_pct IS NOT NULL AND income_level IN ('High income', 'Low income')
    GROUP BY emission_year
)
SELECT *, gap - max(gap) OVER (ORDER BY emission_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS gap_change
FROM years
