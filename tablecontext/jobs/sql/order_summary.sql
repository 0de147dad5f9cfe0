SELECT o.id AS order_id, c.full_name AS customer, o.status, count(i.order_id) AS item_count,
       coalesce(sum(i.quantity::BIGINT * i.unit_cents), 0)::BIGINT AS total_cents
FROM shop_orders o
JOIN customers c ON c.id = o.customer_id
LEFT JOIN order_items i ON i.order_id = o.id
GROUP BY ALL
