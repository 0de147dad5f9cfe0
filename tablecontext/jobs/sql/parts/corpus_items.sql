WITH plans AS ({{catalog_plans}}) FROM ({{planned_items}})
