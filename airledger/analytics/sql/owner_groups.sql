WITH RECURSIVE stakes AS (
    SELECT DISTINCT sector, source_id, parent_name
    FROM sector_ownership
    WHERE source_id IS NOT NULL AND parent_name IS NOT NULL
), links AS (
    SELECT DISTINCT a.parent_name, b.parent_name AS partner FROM stakes AS a JOIN stakes AS b USING (sector, source_id)
), reached(origin, parent_name) AS (
    SELECT parent_name, parent_name FROM links GROUP BY parent_name HAVING parent_name = min(partner)
    UNION
    SELECT origin, partner FROM reached JOIN links USING (parent_name) WHERE partner > origin
), members AS (
    SELECT parent_name, min(origin) AS group_name FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_name, count(DISTINCT parent_name) AS owner_count, count(DISTINCT (sector, source_id)) AS facility_count
    FROM members JOIN stakes USING (parent_name)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_name)
