WITH described AS (
    SELECT *, rel_id IN (SELECT rel_id FROM ({{foreign_keys}})) AS has_key
    FROM ({{catalog_tables}})
    JOIN ({{classify_tables}}) USING (rel_id)
    JOIN ({{relation_questions}}) USING (rel_id))
SELECT schema_name, 'relation' AS probe, rel_id, question, NULL AS collection
FROM described
QUALIFY row_number() OVER (PARTITION BY schema_name ORDER BY has_key DESC, table_order) = 1
UNION ALL
SELECT schema_name, 'memory', rel_id, 'What do we know about ' || entity || ' 1?', table_name || ':1'
FROM described WHERE layer = 'memory'
QUALIFY row_number() OVER (PARTITION BY schema_name ORDER BY table_order) = 1
