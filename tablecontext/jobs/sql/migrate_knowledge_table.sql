WITH source_rows AS ({{order_item_rows}}), lines AS ({{shop_lines}})
SELECT id, doc_index, filename, row_from, row_to, row_count, text FROM ({{packed_documents}})
