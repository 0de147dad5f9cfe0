WITH texts AS (
    SELECT 'customers' AS table_name, id, notes AS raw FROM customers
    UNION ALL SELECT 'products', id, description FROM products
    UNION ALL SELECT 'shop_orders', id, note FROM shop_orders)
SELECT table_name, id, ({{cleaned_texts}})[1] AS cleaned,
       coalesce(length({{normalised_text}}) > 400, false) AS truncated
FROM (SELECT *, [raw] AS raws FROM texts)
