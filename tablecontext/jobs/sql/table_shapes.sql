SELECT rel_id, schema_name || '.' || table_name AS qualified_name, kind,
       coalesce(all_names, '') AS column_names,
       coalesce(array_to_string(names, ','), '') AS primary_key,
       coalesce(len(names) > 1, false) AS composite_key,
       coalesce(uniques, '') AS unique_keys, view_sql
FROM ({{catalog_tables}})
LEFT JOIN (SELECT rel_id, string_agg(column_name, ',' ORDER BY ordinal) AS all_names
           FROM db_columns GROUP BY rel_id) USING (rel_id)
LEFT JOIN ({{primary_keys}}) USING (rel_id)
LEFT JOIN (SELECT rel_id,
                  string_agg(key_columns, ';' ORDER BY constraint_name, constraint_id) AS uniques
           FROM ({{catalog_keys}}) WHERE contype = 'u' GROUP BY rel_id) USING (rel_id)
WHERE table_name NOT IN ('scratch', 'import_rows', 'users')
