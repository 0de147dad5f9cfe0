SELECT coalesce('public.' || table_name, 'total') AS scope, layer, time_column,
       sum(row_count)::BIGINT AS row_count,
       count(*) FILTER (source_layer = 'ontology') AS definitions,
       count(row_from) AS documents, count(collection) AS memories,
       sum(len(relations))::BIGINT AS edges
FROM ({{corpus_items}}) JOIN ({{catalog_plans}}) USING (table_name)
GROUP BY GROUPING SETS ((table_name, layer, time_column), ())
