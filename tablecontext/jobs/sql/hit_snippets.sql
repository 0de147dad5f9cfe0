WITH items AS ({{corpus_items}}), asked AS ({{general_questions}})
SELECT question_id, hit_rank, coalesce(filename, id) AS title, {{snippet}} AS snippet
FROM ({{document_hits}}) JOIN items USING (id) WHERE hit_rank <= 3
