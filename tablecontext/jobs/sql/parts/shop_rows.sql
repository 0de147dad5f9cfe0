-- The six tables of the shop as source rows: sort keys, column names and uncleaned texts.
WITH people AS (FROM customers)
FROM ({{customer_rows}}) UNION ALL FROM ({{lookup_rows}}) UNION ALL FROM ({{product_rows}})
UNION ALL FROM ({{order_rows}}) UNION ALL FROM ({{order_item_rows}})
