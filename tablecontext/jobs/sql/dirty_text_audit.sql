SELECT table_name, source_layer, count(*) AS items, count(*) FILTER ({{is_dirty}}) AS dirty_items,
       count(*) FILTER (contains(text, 'html_base64')) AS base64_items,
       count(*) FILTER (contains(text, '"tenant_id"')) AS tenant_items,
       count(*) FILTER (contains(text, '\"')) AS escaped_items
FROM ({{corpus_items}}) GROUP BY table_name, source_layer
