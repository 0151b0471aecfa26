-- Every landed record, split into cells without their quoting.
SELECT path, line_no, [
    CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS cells
FROM landing_lines
