WITH people AS (FROM customers), source_rows AS ({{customer_rows}}),
plans AS (SELECT * REPLACE (['email'] AS primary_key) FROM ({{shop_plans}}))
SELECT row_id AS customer_id, 'pg::public.customers::memory::' || record_key AS memory_id,
       count(*) OVER (PARTITION BY record_key) = 1 AS accepted,
       CASE WHEN accepted THEN line END AS text
FROM ({{lines}})
