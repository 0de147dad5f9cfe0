WITH RECURSIVE below AS (
    SELECT id, if(parent_id IS NULL, 'rooted', 'orphaned') AS outcome, id AS root_id, 0 AS depth,
           'categories/' || id AS path
    FROM categories WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM categories)
    UNION ALL
    SELECT child.id, outcome, root_id, depth + 1, path || ' > categories/' || child.id
    FROM below JOIN categories child ON child.parent_id = below.id)
SELECT id, coalesce(below.outcome, 'looping') AS outcome, rooted.root_id, rooted.depth, rooted.path
FROM categories LEFT JOIN below USING (id)
LEFT JOIN (FROM below WHERE outcome = 'rooted') rooted USING (id)
