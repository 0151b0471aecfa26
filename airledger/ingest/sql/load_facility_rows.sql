SELECT * EXCLUDE (kind, parent_name) FROM {{ ingest.loaded_sector_rows }} WHERE kind = 'sources'
