-- The raw table with NaN as null.
SELECT * REPLACE (
    nullif(overall_share_percent, 'NaN') AS overall_share_percent,
    nullif(percentage_of_operation, 'NaN') AS percentage_of_operation
)
FROM sector_ownership
