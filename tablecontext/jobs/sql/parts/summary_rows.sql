-- The order summary as source rows.
SELECT 'order_summary' AS table_name, order_id AS row_id, 0 AS second_key, NULL::BIGINT AS row_time,
       ['order_id', 'customer', 'status', 'item_count', 'total_cents'] AS names,
       [order_id::VARCHAR, customer, status, item_count::VARCHAR, total_cents::VARCHAR] AS raws
FROM ({{order_summary}})
