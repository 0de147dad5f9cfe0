-- Orders as source rows.
SELECT 'shop_orders' AS table_name, id AS row_id, 0 AS second_key, epoch_us(placed_at) AS row_time,
       ['id', 'customer_id', 'status', 'placed_at', 'note', 'promised_for', 'gift_sku'] AS names,
       [id::VARCHAR, customer_id::VARCHAR, status] || [{{time_text}} FOR t IN [placed_at]]
       || [note, promised_for, gift_sku] AS raws
FROM shop_orders
