SELECT page_id, endpoint,
    CASE
        WHEN body IS NULL THEN 'no_body'
        WHEN json_type(page) IS DISTINCT FROM 'ARRAY' THEN 'not_a_json_array'
        WHEN json_array_length(page) <> 2 OR json_type(page, '$[1]') <> 'ARRAY' THEN 'no_record_list'
    END AS problem
FROM (SELECT *, try_cast(body AS JSON) AS page FROM indicator_pages)
WHERE problem IS NOT NULL
