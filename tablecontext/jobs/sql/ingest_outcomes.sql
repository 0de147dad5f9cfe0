SELECT run_id, rel_id, call_kind, count(*) AS replies,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'unacknowledged') AS unacknowledged,
       sum(edges_made)::BIGINT AS edges,
       count(*) FILTER (call_kind = 'document' AND relations_error <> '') AS relation_errors
FROM ({{judged_replies}}) GROUP BY run_id, rel_id, call_kind
