-- The relation `source_rows` rendered under the shop's declared keys.
WITH plans AS ({{shop_plans}}) FROM ({{lines}})
