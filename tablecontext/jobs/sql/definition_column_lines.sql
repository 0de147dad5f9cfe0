WITH pointing AS (
    SELECT rel_id, column_name,
           arg_min(target_table || '.' || array_to_string(theirs, ', '), key_no) AS target
    FROM (SELECT *, unnest(own) AS column_name FROM ({{foreign_keys}})) GROUP BY ALL
), sentences AS (
    SELECT rel_id, column_no, printf('- %s (%s) - %s.', column_name, data_type, concat_ws(', ',
               CASE WHEN list_contains(names, column_name) THEN 'primary key' END,
               'references ' || target, if(nullable, 'optional', 'required'), default_text)) AS line
    FROM ({{catalog_columns}})
    LEFT JOIN ({{primary_keys}}) USING (rel_id) LEFT JOIN pointing USING (rel_id, column_name)
    UNION ALL BY NAME
    SELECT rel_id, constraint_name, constraint_id,
           '- Unique constraint on ' || array_to_string(names, ' and ') || '.' AS line
    FROM ({{declared_keys}}) WHERE contype = 'u')
SELECT rel_id,
       row_number() OVER (PARTITION BY rel_id
                          ORDER BY column_no NULLS LAST, constraint_name, constraint_id)::INT
           AS line_no, line
FROM sentences
