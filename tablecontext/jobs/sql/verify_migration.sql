WITH items AS ({{corpus_items}}),
probes AS (FROM ({{verification_probes}}) WHERE schema_name = 'public'),
asked AS (SELECT 0 AS corpus, probe AS question_id, question FROM probes WHERE collection IS NULL),
found AS (
    SELECT question_id AS probe, hit_rank, id FROM ({{document_hits}})
    UNION ALL
    SELECT probe, 1, id FROM probes JOIN items USING (collection))
SELECT probe, coalesce(found.hit_rank, 0) AS hit_rank, question,
       count(id) OVER (PARTITION BY probe)::INT AS hits,
       count(CASE WHEN {{is_dirty}} THEN 1 END) OVER (PARTITION BY probe)::INT AS dirty_hits,
       coalesce(filename, id) AS title, {{snippet}} AS snippet
FROM probes LEFT JOIN found USING (probe) LEFT JOIN items USING (id)
QUALIFY coalesce(found.hit_rank, 0) <= 3
