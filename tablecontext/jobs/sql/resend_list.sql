WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY sent_id) AS attempts
    FROM ({{judged_replies}}) WHERE sent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sent_id ORDER BY logged_at DESC, reply_id DESC) = 1)
SELECT sent_id, run_id, rel_id, call_kind,
       CASE WHEN outcome = 'failed' THEN 'rejected'
            WHEN outcome = 'unacknowledged' THEN 'unacknowledged'
            WHEN call_kind = 'document' AND state = 'failed' THEN 'index_failed'
            WHEN call_kind = 'document' AND state = 'pending' THEN 'index_pending' END AS reason,
       attempts
FROM latest LEFT JOIN ({{index_status_reconciliation}}) USING (run_id, item_id)
WHERE reason IS NOT NULL
