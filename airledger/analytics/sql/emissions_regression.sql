-- The three standardized coefficients follow from the correlations by Cramer's rule.
WITH moments AS (
    SELECT count(*) AS fact_count, avg(y) AS mean_y, stddev(y) AS spread_y,
        [avg(a), avg(b), avg(c)] AS means, [stddev(a), stddev(b), stddev(c)] AS spreads,
        corr(a, b) AS ab, corr(a, c) AS ac, corr(b, c) AS bc, corr(a, y) AS ay, corr(b, y) AS yb, corr(c, y) AS cy
    FROM (SELECT population AS a, gdp_usd AS b, renewable_pct AS c, total AS y FROM {{ analytics.facts }})
    WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
    HAVING least(count(DISTINCT a), count(DISTINCT b), count(DISTINCT c), count(DISTINCT y)) > 1
), solved AS (
    SELECT *, 1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc AS determinant, [
        (ay * (1 - bc * bc) + yb * (ac * bc - ab) + cy * (ab * bc - ac)) / determinant,
        (ay * (ac * bc - ab) + yb * (1 - ac * ac) + cy * (ab * ac - bc)) / determinant,
        (ay * (ab * bc - ac) + yb * (ab * ac - bc) + cy * (1 - ab * ab)) / determinant
    ] AS betas
    FROM moments
    WHERE determinant > 1e-10
), predictors AS (
    SELECT unnest(['population', 'gdp_usd', 'renewable_pct']) AS term, unnest(betas) AS standardized,
        unnest(betas) * spread_y / unnest(spreads) AS coefficient, unnest(means) AS mean, mean_y,
        list_dot_product(betas, [ay, yb, cy]) AS r_squared, fact_count
    FROM solved
)
SELECT term, coefficient, standardized, (rank() OVER (ORDER BY abs(standardized) DESC))::INT AS importance_rank,
    r_squared, fact_count
FROM predictors
UNION ALL
SELECT 'intercept', mean_y - sum(coefficient * mean), NULL, NULL, r_squared, fact_count
FROM predictors
GROUP BY mean_y, r_squared, fact_count
