SELECT country_name, emission_year, total_emissions_mtco2, temperature_k,
    CASE
        WHEN count(*) OVER country >= 3 AND max(temperature_k) OVER country - min(temperature_k) OVER country >= 1e-6
        THEN regr_slope(total, temperature_k) OVER country
    END AS slope,
    total - slope * (temperature_k - avg(temperature_k) OVER country) AS adjusted_mtco2
FROM {{ analytics.facts }} JOIN {{ analytics.yearly_temperatures }} USING (country_name, emission_year)
WINDOW country AS (PARTITION BY country_name)
