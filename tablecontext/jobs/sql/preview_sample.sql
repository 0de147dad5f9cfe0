SELECT coalesce(filename, 'public.' || table_name || ' (memory sample).md') AS filename,
       table_name, text
FROM ({{corpus_items}})
QUALIFY row_number() OVER (PARTITION BY table_name, source_layer ORDER BY doc_index, row_id) = 1
