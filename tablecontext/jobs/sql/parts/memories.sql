-- The relation `people`, which has the columns of customers, as memories.
WITH source_rows AS ({{customer_rows}})
SELECT 'pg::public.customers::memory::' || record_key AS id,
       'customers:' || record_key AS collection, label AS entity, line AS text, row_id
FROM ({{shop_lines}})
