-- The customers after their latest revisions.
WITH latest AS ({{latest_revisions}})
FROM customers ANTI JOIN latest USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, deleted) FROM latest WHERE NOT deleted
