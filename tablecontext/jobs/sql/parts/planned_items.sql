-- Every definition, document and memory of the shop's tables in the relation `plans`.
WITH source_rows AS (FROM ({{shop_rows}}) UNION ALL FROM ({{summary_rows}})),
all_lines AS ({{lines}}),
stated AS (
    SELECT rel_id, table_name, table_order, layer,
           (SELECT count(*) FROM all_lines l WHERE l.table_name = plans.table_name) AS row_count,
           coalesce(related, []) AS related,
           ['pg::' || name || '::table' FOR name IN coalesce(related, [])] AS related_ids,
           'pg::public.' || table_name || '::table' AS definition_id
    FROM plans LEFT JOIN (
        SELECT rel_id, list(related_table ORDER BY related_no) AS related FROM ({{related_tables}})
        WHERE related_rel_id IN (SELECT rel_id FROM plans) GROUP BY rel_id) USING (rel_id)
),
lines AS (FROM all_lines WHERE layer <> 'memory')
SELECT definition_id AS id, table_name, 'ontology' AS source_layer, text, related,
       related_ids AS relations, 'public.' || table_name || ' (table definition).md' AS filename,
       table_order - 1 AS doc_index, 0 AS batch_no, 0 AS row_count
FROM stated JOIN ({{definition_markdown}}) USING (rel_id)
UNION ALL BY NAME
SELECT d.id, table_name, d.layer AS source_layer, text, related,
       [definition_id] || related_ids AS relations, filename, doc_index, batch_no, d.row_count,
       row_from, row_to, event_start, event_end
FROM ({{packed_documents}}) d JOIN stated USING (table_name)
UNION ALL BY NAME
SELECT 'pg::public.' || table_name || '::memory::' || record_key AS id, table_name,
       layer AS source_layer, line AS text, []::VARCHAR[] AS relations,
       table_name || ':' || record_key AS collection, 1 AS row_count, row_id
FROM all_lines WHERE layer = 'memory'
