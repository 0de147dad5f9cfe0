WITH source_rows AS (FROM ({{shop_rows}}) UNION ALL FROM ({{summary_rows}}))
SELECT table_name, table_order, count(row_id) AS row_count
FROM ({{catalog_tables}}) LEFT JOIN source_rows USING (table_name)
WHERE schema_name = 'public' GROUP BY ALL
