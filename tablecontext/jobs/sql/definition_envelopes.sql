SELECT rel_id, id, json_object(
    'id', id,
    'additional_metadata', json_object(
        'pg_schema', schema_name, 'pg_table', table_name, 'pg_kind', kind, 'pg_part', 'ontology',
        'pg_database', 'context', 'source_layer', 'ontology', 'primary_key', coalesce(names, []),
        'composite_key', coalesce(len(names) > 1, false), 'unique_keys', coalesce(uniques, []),
        'column_names', coalesce(all_names, []), 'related_tables', coalesce(related, []),
        'junction', junction, 'self_referencing', self_referencing, 'row_count', row_count,
        'rows_stored_as', rows_stored_as),
    'relations', json_object('ids', ['pg::' || name || '::table' FOR name IN coalesce(related, [])])
)::VARCHAR AS envelope
FROM ({{definition_documents}})
JOIN ({{catalog_tables}}) USING (rel_id)
LEFT JOIN ({{primary_keys}}) USING (rel_id)
LEFT JOIN (SELECT rel_id, list(column_name ORDER BY ordinal) AS all_names
           FROM db_columns GROUP BY rel_id) USING (rel_id)
LEFT JOIN (SELECT rel_id, list(key_columns ORDER BY constraint_name, constraint_id) AS uniques
           FROM ({{catalog_keys}}) WHERE contype = 'u' GROUP BY rel_id) USING (rel_id)
LEFT JOIN (SELECT rel_id, list(related_table ORDER BY related_no) AS related
           FROM ({{related_tables}}) GROUP BY rel_id) USING (rel_id)
