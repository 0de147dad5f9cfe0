SELECT id AS src, unnest(relations) AS dst, generate_subscripts(relations, 1)::INT AS edge_no
FROM ({{corpus_items}})
