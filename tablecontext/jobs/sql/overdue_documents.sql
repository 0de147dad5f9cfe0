SELECT run_id, item_id, accepted_at + INTERVAL 300 SECOND AS deadline,
       coalesce(deciding.state, 'pending') AS state, deciding.logged_at AS decided_at
FROM ({{decided_documents}})
WHERE deadline < (SELECT max(logged_at) FROM store_replies)
  AND (decided_at IS NULL OR decided_at > deadline)
