SELECT id, table_name, source_layer, filename, collection, text, len(relations) AS edge_count
FROM ({{corpus_items}})
