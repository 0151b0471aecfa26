-- The mean temperature of each country's box in the years that have all twelve months.
WITH boxes AS (
    SELECT country AS box, year(month_start) AS year, avg(temperature_k) AS temperature_k
    FROM {{ analytics.weather_country_month }}
    GROUP BY ALL
    HAVING count(temperature_k) = 12
)
SELECT country AS country_name, indicator_emissions.year AS emission_year, temperature_k
FROM indicator_emissions JOIN boxes ON box = lower(iso2_code) AND boxes.year = indicator_emissions.year
