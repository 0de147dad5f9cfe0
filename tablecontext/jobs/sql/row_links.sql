SELECT * EXCLUDE (table_name) FROM ({{shop_links}})
