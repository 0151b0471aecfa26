-- The facts, with what the loaders write standing in for the stored raw tables.
WITH loaded_rows AS {{ ingest.loaded_sector_rows }},
national_totals AS {{ ingest.load_national_totals }},
indicator_emissions AS {{ ingest.load_indicator_emissions }},
indicator_context AS {{ ingest.load_indicator_context }},
sector_country AS (FROM loaded_rows WHERE kind = 'country'),
sector_sources AS (FROM loaded_rows WHERE kind = 'sources'),
sector_ownership AS (SELECT * EXCLUDE (start_time) FROM loaded_rows WHERE kind = 'ownership')
FROM {{ plans.fct_country_year }}
