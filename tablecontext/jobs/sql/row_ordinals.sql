SELECT *, (ordinal - 1) // 1000 AS batch_no FROM (
    SELECT 'shop_orders' AS table_name, id::VARCHAR AS record_key,
           row_number() OVER (ORDER BY placed_at NULLS LAST, id) AS ordinal
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', order_id || '-' || product_id,
           row_number() OVER (ORDER BY order_id, product_id)
    FROM order_items)
