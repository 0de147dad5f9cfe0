WITH mentions AS (
    SELECT rel_id, target_rel_id AS related_rel_id, target_table AS related_table,
           [0, key_no] AS turn
    FROM ({{foreign_keys}}) WHERE same_schema
    UNION ALL
    SELECT rel_id, child_rel_id, child_table, [1, child_no] FROM ({{one_to_many}}))
SELECT rel_id, related_rel_id,
       row_number() OVER (PARTITION BY rel_id ORDER BY min(turn))::INT AS related_no, related_table
FROM mentions WHERE rel_id <> related_rel_id GROUP BY rel_id, related_rel_id, related_table
