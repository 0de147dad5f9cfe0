SELECT rel_id, 'pg::' || qualified_name || '::table' AS id,
       qualified_name || ' (table definition).md' AS filename, text, layer AS rows_stored_as,
       row_estimate AS row_count, coalesce(array_to_string(names, ','), '') AS primary_key,
       junction, self_referencing, coalesce(ids, '') AS relations
FROM ({{classify_tables}})
JOIN db_relations USING (rel_id)
JOIN ({{definition_text}}) USING (rel_id)
JOIN ({{junction_tables}}) USING (rel_id)
LEFT JOIN ({{primary_keys}}) USING (rel_id)
LEFT JOIN (SELECT rel_id,
                  string_agg('pg::' || related_table || '::table', ',' ORDER BY related_no) AS ids
           FROM ({{related_tables}}) GROUP BY rel_id) USING (rel_id)
