SELECT constraint_id, target_rel_id AS rel_id,
       row_number() OVER (PARTITION BY target_rel_id
                          ORDER BY constraint_name, table_name, constraint_id)::INT AS child_no,
       k.rel_id AS child_rel_id, source_table AS child_table,
       array_to_string(own, ',') AS child_columns, array_to_string(theirs, ',') AS local_columns
FROM ({{foreign_keys}}) k WHERE same_schema
