-- Every record of every readable page, with its place in the page.
SELECT page_id, endpoint, generate_subscripts(records, 1) AS place, unnest(records) AS record
FROM (SELECT *, json_extract(try_cast(body AS JSON), '$[1][*]') AS records FROM indicator_pages)
ANTI JOIN {{ ingest.unreadable_pages }} USING (page_id)
