-- Accepted documents with the first poll that decides them, without and with the graph.
SELECT run_id, item_id, accepted_at,
       polls[1] AS deciding, [p FOR p IN polls IF p.status <> 'graph_creation'][1] AS with_graph
FROM (SELECT run_id, item_id, min(logged_at) AS accepted_at FROM ({{judged_replies}})
      WHERE call_kind = 'document' AND outcome = 'accepted' GROUP BY ALL)
LEFT JOIN (
    SELECT run_id, item_id, list({
        'status': indexing_status, 'logged_at': logged_at, 'error_text': error_text,
        'state': if(indexing_status IN ('failed', 'errored'), 'failed', 'settled')
    } ORDER BY logged_at, reply_id) AS polls
    FROM store_replies
    WHERE call_kind = 'status'
      AND indexing_status IN ('completed', 'graph_creation', 'failed', 'errored')
    GROUP BY ALL) USING (run_id, item_id)
