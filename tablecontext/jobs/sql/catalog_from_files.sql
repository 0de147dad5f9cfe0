WITH source_rows AS ({{shop_rows}}),
types(table_name, spark_types) AS (VALUES
    ('customers', ['bigint', 'string', 'string', 'string', 'timestamp', 'date', 'boolean',
                   'string', 'bigint']),
    ('categories', ['bigint', 'string', 'bigint']),
    ('products', ['bigint', 'string', 'string', 'int', 'bigint', 'string', 'double',
                  'decimal(5,2)', 'boolean', 'array<string>',
                  'struct<finish:string,width_mm:int,load_kg:double,foldable:boolean>', 'binary',
                  'array<smallint>']),
    ('product_tags', ['bigint', 'bigint']),
    ('shop_orders', ['bigint', 'bigint', 'string', 'timestamp', 'string', 'string', 'string']),
    ('order_items', ['bigint', 'bigint', 'int', 'int']))
SELECT table_name, place::INT AS ordinal, name AS column_name, spark_types[place] AS data_type,
       count(*) AS row_count, count(*) - count(raw) AS null_count
FROM (SELECT table_name, generate_subscripts(names, 1) AS place, unnest(names) AS name,
             unnest(raws) AS raw FROM source_rows)
JOIN types USING (table_name)
GROUP BY ALL
