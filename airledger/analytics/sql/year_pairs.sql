-- Every fact that has a fact of the same country one year earlier, which is given as a struct.
WITH facts AS {{ analytics.facts }}
SELECT facts.*, earlier
FROM facts
JOIN facts AS earlier ON earlier.country_name = facts.country_name AND earlier.emission_year + 1 = facts.emission_year
