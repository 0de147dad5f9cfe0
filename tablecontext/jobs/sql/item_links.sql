WITH plans AS ({{catalog_plans}}), source_rows AS ({{shop_rows}}), lines AS ({{lines}}),
sizes AS (SELECT 1000 AS batch_size, 24000 AS budget),
homes AS (
    SELECT label, link_list, 'pg::public.' || table_name || CASE layer
        WHEN 'memory' THEN '::memory::' || record_key
        WHEN 'episode' THEN printf('::episodes::%05d', doc_index)
        ELSE printf('::rows::%05d', doc_index) END AS id
    FROM ({{placed_lines}}))
SELECT src, id AS dst, count(*) AS links
FROM (SELECT id AS src, unnest(link_list) AS label FROM homes) JOIN homes USING (label)
GROUP BY ALL
