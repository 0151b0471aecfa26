"""The models built on the raw tables: staging views, fact tables, the star schema and the facility store."""
