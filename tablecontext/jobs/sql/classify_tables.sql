SELECT rel_id, schema_name || '.' || table_name AS qualified_name,
       CASE WHEN names IS NULL OR kind = 'view' THEN 'knowledge'
            WHEN person_like THEN 'memory'
            WHEN dated.time_column IS NOT NULL THEN 'episode'
            ELSE 'knowledge' END AS layer,
       CASE layer WHEN 'episode' THEN dated.time_column END AS time_column,
       regexp_replace(table_name, 's$', '') AS entity
FROM ({{catalog_tables}})
JOIN ({{detect_person_tables}}) USING (rel_id)
JOIN ({{detect_time_column}}) dated USING (rel_id)
LEFT JOIN ({{primary_keys}}) USING (rel_id)
