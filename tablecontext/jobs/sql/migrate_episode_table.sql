WITH lines AS ({{order_lines}})
SELECT id, doc_index, filename, row_from, row_to, row_count, event_start, event_end, text
FROM ({{packed_documents}})
