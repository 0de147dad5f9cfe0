WITH candidates AS (
    SELECT 'sku' AS candidate, id, [sku] AS raws FROM products
    UNION ALL SELECT 'email', id, [email] FROM customers
    UNION ALL SELECT 'name_birth', id, [full_name] || [{{time_text}} FOR t IN [born_on]]
    FROM customers)
SELECT candidate, array_to_string([coalesce(v, 'null') FOR v IN {{cleaned_texts}}], '-') AS record_key,
       count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM candidates GROUP BY 1, 2 HAVING count(*) > 1
