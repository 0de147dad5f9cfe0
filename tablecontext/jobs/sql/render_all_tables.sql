WITH plans AS ({{catalog_plans}}),
source_rows AS (FROM ({{shop_rows}}) UNION ALL FROM ({{summary_rows}}))
SELECT label, table_name, layer, event_time, line FROM ({{lines}})
