WITH people AS (SELECT id FROM ({{latest_revisions}}) WHERE deleted),
their_orders AS (SELECT id FROM shop_orders WHERE customer_id IN (FROM people)),
split AS (
    SELECT id, table_name, source_layer, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM ({{context_corpus}}))
    WHERE source_layer <> 'ontology'
), judged AS (
    SELECT *, try_cast(regexp_extract(line, '^(?:On [^,]+, )?\w+/(-?\d+)', 1) AS BIGINT) AS lead,
           CASE WHEN lead IS NULL THEN false
                WHEN table_name = 'customers' THEN lead IN (FROM people)
                ELSE table_name IN ('shop_orders', 'order_items', 'order_summary')
                     AND lead IN (FROM their_orders) END AS erased
    FROM split
)
SELECT id, table_name, count(*) FILTER (erased) AS removed,
       if(removed < count(lead), string_agg(line, chr(10) ORDER BY n) FILTER (NOT erased), NULL)
           AS text
FROM judged GROUP BY id, table_name
