SELECT rel_id, first(names ORDER BY constraint_name, constraint_id) AS names
FROM ({{declared_keys}}) WHERE contype = 'p' GROUP BY rel_id
