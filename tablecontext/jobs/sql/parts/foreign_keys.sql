-- Foreign keys with their paired columns as the lists `own` and `theirs`.
WITH listed AS ({{catalog_tables}}),
pairs AS (
    SELECT k.*, a.column_name AS own_name, b.column_name AS their_name, p.names AS target_key,
           list_sort(list(b.column_name) OVER (PARTITION BY constraint_id)) = list_sort(p.names)
               AS rearranged
    FROM (SELECT *, generate_subscripts(key_ordinals, 1) AS place FROM db_constraints
          WHERE contype = 'f' AND len(key_ordinals) = len(target_ordinals)) k
    JOIN db_columns a ON a.rel_id = k.rel_id AND a.ordinal = key_ordinals[place]
    JOIN db_columns b ON b.rel_id = k.target_rel_id AND b.ordinal = target_ordinals[place]
    LEFT JOIN ({{primary_keys}}) p ON p.rel_id = k.target_rel_id
), resolved AS (
    SELECT constraint_id, rel_id, constraint_name, target_rel_id, delete_code,
           list(own_name ORDER BY turn, place) AS own,
           list(their_name ORDER BY turn, place) AS theirs
    FROM (SELECT *, if(rearranged, list_position(target_key, their_name), 0) AS turn FROM pairs)
    GROUP BY constraint_id, rel_id, constraint_name, target_rel_id, delete_code
    HAVING count(*) = max(len(key_ordinals))
)
SELECT resolved.*, s.table_name, s.schema_name || '.' || s.table_name AS source_table,
       t.table_name AS target_name, t.schema_name || '.' || t.table_name AS target_table,
       s.schema_name = t.schema_name AS same_schema,
       row_number() OVER (PARTITION BY s.rel_id ORDER BY constraint_name, constraint_id)::INT
           AS key_no
FROM resolved
JOIN listed s ON s.rel_id = resolved.rel_id
JOIN listed t ON t.rel_id = resolved.target_rel_id
