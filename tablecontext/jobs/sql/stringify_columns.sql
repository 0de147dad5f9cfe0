WITH people AS (FROM customers),
source_rows AS (FROM ({{customer_rows}}) UNION ALL FROM ({{product_rows}}))
FROM (SELECT table_name, row_id AS id, unnest(names) AS column_name,
             unnest({{cleaned_texts}}) AS value_text FROM source_rows)
WHERE column_name IN ('sku', 'price_cents', 'weight_kg', 'tax_rate', 'in_stock', 'keywords',
                      'thumbnail', 'created_at', 'born_on', 'newsletter')
