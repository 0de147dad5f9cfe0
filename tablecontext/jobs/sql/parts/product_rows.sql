-- Products as source rows.
SELECT 'products' AS table_name, id AS row_id, 0 AS second_key, NULL::BIGINT AS row_time,
       ['id', 'sku', 'name', 'price_cents', 'category_id', 'description', 'weight_kg', 'tax_rate',
        'in_stock', 'keywords', 'specs', 'thumbnail', 'embedding'] AS names,
       [id::VARCHAR, sku, name, price_cents::VARCHAR, category_id::VARCHAR, description,
        doubles[1], tax_rate::VARCHAR, in_stock::VARCHAR, encoded[1],
        CASE WHEN specs IS NOT NULL THEN
            '{"finish":' || coalesce(encoded[2], 'null')
            || ',"width_mm":' || coalesce(specs.width_mm::VARCHAR, 'null')
            || ',"load_kg":' || if(isfinite(specs.load_kg), doubles[2], 'null')
            || ',"foldable":' || coalesce(specs.foldable::VARCHAR, 'null') || '}' END,
        CASE WHEN thumbnail IS NOT NULL THEN '' END, to_json(embedding)::VARCHAR] AS raws
FROM (
    SELECT *, [{{double_text}} FOR x IN [weight_kg, specs.load_kg]] AS doubles,
           [array_to_string([if(piece LIKE '\u%', lower(piece), piece)
                             FOR piece IN regexp_extract_all(j, '\\u....|\\.|[^\\]+')], '')
            FOR j IN [to_json(keywords)::VARCHAR, to_json(specs.finish)::VARCHAR]] AS encoded
    FROM products)
