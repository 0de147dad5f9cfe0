WITH source_rows AS ({{order_rows}}) FROM ({{shop_lines}})
