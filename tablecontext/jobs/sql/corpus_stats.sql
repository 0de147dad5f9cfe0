SELECT table_name, source_layer, count(*) AS items, sum(row_count)::BIGINT AS source_rows,
       sum(strlen(text))::BIGINT AS total_bytes, max(strlen(text)) AS max_bytes,
       count(*) FILTER (strlen(text) > 24000) AS over_budget,
       count(DISTINCT collection) AS collections
FROM ({{corpus_items}}) GROUP BY table_name, source_layer
