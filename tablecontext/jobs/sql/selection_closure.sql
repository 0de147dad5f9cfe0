WITH RECURSIVE keys AS ({{foreign_keys}}), listed AS ({{catalog_tables}}),
needed(rel_id, distance, needed_by) USING KEY (rel_id) AS (
    SELECT rel_id, 0, rel_id FROM listed
    WHERE table_name IN ('invoices', 'invoice_lines', 'payments')
    UNION ALL
    SELECT target_rel_id, min(distance) + 1, min(needed_by)
    FROM needed JOIN keys USING (rel_id)
    WHERE target_rel_id NOT IN (SELECT rel_id FROM recurring.needed)
    GROUP BY target_rel_id)
SELECT rel_id, schema_name || '.' || table_name AS qualified_name, distance, needed_by
FROM needed JOIN listed USING (rel_id)
