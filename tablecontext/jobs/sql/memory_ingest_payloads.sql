WITH neighbours AS (
    SELECT coalesce(list(related_table ORDER BY related_no), []) AS related
    FROM ({{related_tables}}) JOIN db_relations USING (rel_id)
    WHERE schema_name = 'public' AND table_name = 'customers')
SELECT collection, 'memory' AS payload_type, 'context' AS target_database, true AS upsert,
       json_object('pg_schema', 'public', 'pg_table', 'customers', 'pg_kind', 'table',
                   'pg_part', 'memory', 'pg_database', 'context', 'source_layer', 'memory',
                   'entity', entity, 'related_tables', (FROM neighbours))::VARCHAR
           AS additional_metadata,
       json_array(json_object('id', id, 'text', text, 'infer', false))::VARCHAR AS memories
FROM ({{migrate_memory_table}})
