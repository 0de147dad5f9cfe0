SELECT rel_id, printf(
    'How does %s.%s relate to %s?', schema_name, table_name,
    coalesce(string_agg(related_table, ' and ' ORDER BY related_no), 'other tables')) AS question
FROM ({{catalog_tables}}) LEFT JOIN ({{related_tables}}) USING (rel_id)
GROUP BY rel_id, schema_name, table_name
