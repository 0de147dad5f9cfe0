WITH RECURSIVE keys AS ({{foreign_keys}}), listed AS ({{catalog_tables}}),
links AS (
    SELECT rel_id AS a, target_rel_id AS b FROM keys UNION SELECT target_rel_id, rel_id FROM keys
), lowest(rel_id, group_id) USING KEY (rel_id) AS (
    SELECT rel_id, rel_id FROM listed
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM lowest changed JOIN links ON a = changed.rel_id
    JOIN recurring.lowest known ON known.rel_id = b AND known.group_id > changed.group_id
    GROUP BY b)
SELECT rel_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_tables,
       count(DISTINCT schema_name) OVER (PARTITION BY group_id) AS group_schemas
FROM lowest JOIN listed USING (rel_id)
