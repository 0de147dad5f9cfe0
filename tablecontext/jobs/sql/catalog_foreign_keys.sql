SELECT constraint_id, rel_id, key_no, constraint_name, array_to_string(own, ',') AS key_columns,
       target_rel_id, target_table, array_to_string(theirs, ',') AS target_columns,
       CASE delete_code WHEN 'r' THEN 'RESTRICT' WHEN 'c' THEN 'CASCADE' WHEN 'n' THEN 'SET NULL'
                        WHEN 'd' THEN 'SET DEFAULT' ELSE 'NO ACTION' END AS on_delete
FROM ({{foreign_keys}})
