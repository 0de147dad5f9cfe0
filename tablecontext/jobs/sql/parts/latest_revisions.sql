FROM customer_revisions WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, revision_id DESC) = 1
