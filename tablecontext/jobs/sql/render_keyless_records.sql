WITH source_rows AS (
    SELECT 'store_replies' AS table_name,
           ['reply_id', 'run_id', 'rel_id', 'logged_at', 'call_kind', 'sent_id', 'item_id',
            'error_text', 'relations_created', 'relations_error', 'indexing_status'] AS names,
           [reply_id, run_id, rel_id]::VARCHAR[] || [{{time_text}} FOR t IN [logged_at]]
           || [call_kind, sent_id, item_id, error_text, relations_created::VARCHAR,
               relations_error, indexing_status] AS raws
    FROM store_replies
), plans AS (
    SELECT 'store_replies' AS table_name, 'knowledge' AS layer, NULL::VARCHAR AS time_column,
           []::VARCHAR[] AS primary_key,
           [{'names': ['rel_id'], 'target': 'db_relations'},
            {'names': ['run_id', 'item_id'], 'target': 'uploads'}] AS links)
SELECT label, line FROM ({{lines}})
