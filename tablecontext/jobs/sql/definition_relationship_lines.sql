WITH keys AS ({{foreign_keys}}),
sentences AS (
    SELECT rel_id, 1 AS section, key_no AS turn,
           printf('- Each %s row belongs to one %s row, linked by %s.%s to %s.%s.', table_name,
                  target_table, table_name, array_to_string(own, ', '), target_table,
                  array_to_string(theirs, ', ')) AS line
    FROM keys
    UNION ALL
    SELECT target_rel_id, 2, child_no,
           printf('- Each %s row can have many %s rows, linked by %s.%s.', target_name,
                  source_table, source_table, array_to_string(own, ', '))
    FROM keys JOIN ({{one_to_many}}) USING (constraint_id)
    UNION ALL
    SELECT rel_id, 3, pair_no,
           printf('- %s connects to %s in a many-to-many relationship through %s.', table_name,
                  target_table, source_table)
    FROM ({{junction_pairs}})
    UNION ALL
    SELECT DISTINCT rel_id, 4, 0, '- ' || table_name || ' references itself, forming a hierarchy.'
    FROM keys WHERE rel_id = target_rel_id)
SELECT rel_id, row_number() OVER (PARTITION BY rel_id ORDER BY section, turn)::INT AS line_no,
       coalesce(line, '- ' || table_name || ' has no foreign key relationships.') AS line
FROM ({{catalog_tables}}) LEFT JOIN sentences USING (rel_id)
