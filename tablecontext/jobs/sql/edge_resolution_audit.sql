WITH present AS (
    SELECT rel_id, 'pg::' || schema_name || '.' || table_name || '::table' AS id
    FROM ({{catalog_tables}})
    WHERE id IN (SELECT item_id FROM ({{judged_replies}})
                 WHERE call_kind = 'document' AND outcome = 'accepted'))
SELECT p.rel_id, p.id, count(related_no) AS edges, count(other.id) AS resolved,
       count(related_no) - count(other.id) AS dangling,
       arg_min('pg::' || related_table || '::table', related_no) FILTER (other.id IS NULL)
           AS first_missing
FROM present p
LEFT JOIN ({{related_tables}}) r ON r.rel_id = p.rel_id
LEFT JOIN present other ON other.rel_id = related_rel_id
GROUP BY p.rel_id, p.id
