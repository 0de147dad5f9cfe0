WITH lines AS ({{order_lines}})
SELECT budget AS target_bytes, row_id AS id, doc_index,
       row_number() OVER (PARTITION BY budget, doc_index ORDER BY n)::INT AS line_no,
       line_bytes::INT AS line_bytes
FROM (
    (WITH sizes AS (SELECT 1000 AS batch_size, 24000 AS budget) FROM ({{placed_lines}}))
    UNION ALL
    (WITH sizes AS (SELECT 250 AS batch_size, 512 AS budget) FROM ({{placed_lines}})))
