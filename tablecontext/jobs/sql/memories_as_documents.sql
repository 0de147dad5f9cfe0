WITH people AS (FROM customers), source_rows AS ({{customer_rows}}), lines AS ({{shop_lines}})
SELECT id, doc_index, filename, row_from, row_to, row_count, text, layer AS source_layer
FROM ({{packed_documents}})
