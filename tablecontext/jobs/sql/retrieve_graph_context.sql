WITH items AS ({{corpus_items}}), asked AS ({{general_questions}}), hits AS ({{document_hits}}),
reached AS (
    SELECT question_id, definition_id, min(hit_rank) AS best_hit_rank, count(*)::INT AS hit_count
    FROM (SELECT question_id, hit_rank, unnest(relations) AS definition_id
          FROM hits JOIN items USING (id))
    GROUP BY ALL)
SELECT reached.*, hits.id IS NOT NULL AS is_hit, text
FROM reached
JOIN items ON items.id = definition_id
LEFT JOIN hits ON hits.question_id = reached.question_id AND hits.id = definition_id
