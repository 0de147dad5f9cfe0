-- The keys and layers that the catalog gives the tables of schema public.
SELECT rel_id, table_name, table_order, layer, time_column, coalesce(names, []) AS primary_key,
       coalesce(links, []) AS links, 'PostgreSQL' AS source_system, kind
FROM ({{catalog_tables}})
JOIN ({{classify_tables}}) USING (rel_id)
LEFT JOIN ({{primary_keys}}) USING (rel_id)
LEFT JOIN (SELECT rel_id, list({'names': own, 'target': target_name} ORDER BY key_no) AS links
           FROM ({{foreign_keys}}) GROUP BY rel_id) USING (rel_id)
WHERE schema_name = 'public'
