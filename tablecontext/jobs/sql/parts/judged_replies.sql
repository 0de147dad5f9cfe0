-- The distinct ingest replies with their outcome.
SELECT DISTINCT *,
       CASE WHEN error_text <> '' THEN 'failed'
            WHEN call_kind = 'memory' OR item_id <> '' THEN 'accepted'
            ELSE 'unacknowledged' END AS outcome,
       if(call_kind = 'document', coalesce(relations_created, 0), 0) AS edges_made
FROM store_replies WHERE call_kind IN ('document', 'memory')
