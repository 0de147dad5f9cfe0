WITH lines AS ({{order_lines}}), sizes AS (SELECT 1000 AS batch_size, 24000 AS budget),
dated AS (
    SELECT doc_index, event_time[:10]::DATE AS event_day,
           row_number() OVER (PARTITION BY doc_index ORDER BY n)::INT AS line_no
    FROM ({{placed_lines}})
), spanned AS (
    SELECT doc_index,
           unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE AS event_day
    FROM dated GROUP BY doc_index)
SELECT event_day, printf('pg::public.shop_orders::episodes::%05d', doc_index) AS id,
       count(line_no)::INT AS events, min(line_no) AS first_line
FROM spanned LEFT JOIN dated USING (doc_index, event_day) GROUP BY event_day, doc_index
