-- The definitions of the tables in the relation `stated`, which gives layer and row count.
SELECT rel_id, concat_ws(chr(10),
    '# ' || schema_name || '.' || table_name,
    '',
    printf('%s.%s is a PostgreSQL %s holding %d rows. %s', schema_name, table_name, kind,
           coalesce(row_count, 0),
           coalesce('Each row is identified by ' || if(len(names) > 1, 'the composite key ', '')
                    || array_to_string(names, ' and ') || '.', 'Rows have no primary key.')),
    nullif(table_comment, ''),
    'Its rows are stored in the context store as ' || CASE layer
        WHEN 'memory' THEN 'memories, one per entity.'
        WHEN 'episode' THEN 'time-ordered episodes.'
        ELSE 'knowledge records.' END,
    '', '## Columns', column_lines,
    '', '## Relationships', relationship_lines,
    chr(10) || '## Definition' || chr(10) || nullif(view_sql, ''),
    '') AS text
FROM (SELECT rel_id, layer, row_count FROM stated)
JOIN ({{catalog_tables}}) USING (rel_id)
LEFT JOIN ({{primary_keys}}) USING (rel_id)
LEFT JOIN (SELECT rel_id, string_agg(line, chr(10) ORDER BY line_no) AS column_lines
           FROM ({{definition_column_lines}}) GROUP BY rel_id) USING (rel_id)
JOIN (SELECT rel_id, string_agg(line, chr(10) ORDER BY line_no) AS relationship_lines
      FROM ({{definition_relationship_lines}}) GROUP BY rel_id) USING (rel_id)
