WITH people AS (FROM customers),
aged AS (
    SELECT customer_id, line, event_time,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY placed_at DESC NULLS LAST, id DESC) AS age
    FROM shop_orders JOIN ({{render_episodes}}) USING (id))
SELECT collection, count(age) AS episode_count, max(event_time) AS last_event_time,
       concat_ws(chr(10), m.text, string_agg(line, chr(10) ORDER BY age DESC)
                                  FILTER (age <= 5 AND event_time IS NOT NULL)) AS text
FROM ({{memories}}) m LEFT JOIN aged ON customer_id = row_id GROUP BY collection, m.text
