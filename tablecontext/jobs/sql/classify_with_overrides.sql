WITH by_hand AS (
    SELECT rel_id, CASE
        WHEN names IS NULL THEN 'knowledge'
        WHEN table_name IN ('users', 'staff', 'payments') THEN 'memory'
        WHEN table_name IN ('payments', 'visits', 'regions', 'audit_trail') THEN 'episode'
        ELSE 'knowledge' END AS layer
    FROM ({{catalog_tables}}) LEFT JOIN ({{primary_keys}}) USING (rel_id))
SELECT rel_id, by_hand.layer,
       CASE by_hand.layer WHEN 'episode' THEN dated.time_column END AS time_column,
       automatic.layer AS automatic_layer, by_hand.layer <> automatic.layer AS differs
FROM by_hand
JOIN ({{classify_tables}}) automatic USING (rel_id)
JOIN ({{detect_time_column}}) dated USING (rel_id)
