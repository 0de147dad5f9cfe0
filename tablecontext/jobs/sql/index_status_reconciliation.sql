SELECT run_id, item_id, coalesce(deciding.state, 'pending') AS state,
       coalesce(with_graph.state, 'pending') AS graph_state,
       CASE deciding.state WHEN 'failed'
           THEN coalesce(nullif(deciding.error_text, ''), 'unknown error') END AS message
FROM ({{decided_documents}})
