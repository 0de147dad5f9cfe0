WITH keys AS ({{foreign_keys}})
SELECT rel_id, row_number() OVER (PARTITION BY rel_id ORDER BY a.key_no, b.key_no)::INT AS pair_no,
       a.table_name, a.source_table, a.own, b.target_table, b.theirs
FROM keys a JOIN keys b USING (rel_id) JOIN ({{junction_tables}}) USING (rel_id)
WHERE junction AND a.key_no <> b.key_no
