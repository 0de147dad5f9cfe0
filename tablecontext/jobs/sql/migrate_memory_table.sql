WITH people AS (FROM customers) SELECT id, collection, entity, text FROM ({{memories}})
