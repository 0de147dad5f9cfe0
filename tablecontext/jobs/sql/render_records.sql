WITH source_rows AS (FROM ({{lookup_rows}}) UNION ALL FROM ({{product_rows}}))
SELECT label, line FROM ({{shop_lines}})
