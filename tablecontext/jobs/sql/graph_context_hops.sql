WITH RECURSIVE steps AS ({{related_tables}}),
walks AS (
    SELECT rel_id, related_rel_id AS context_rel_id, 1 AS hops, related_rel_id AS via FROM steps
    UNION
    SELECT walks.rel_id, related_rel_id, hops + 1, via
    FROM walks JOIN steps ON steps.rel_id = context_rel_id WHERE hops < 3)
SELECT rel_id, context_rel_id, min(hops) AS hops, first(via ORDER BY hops, via) AS via_rel_id
FROM walks WHERE rel_id <> context_rel_id GROUP BY rel_id, context_rel_id
