WITH searched AS (
    SELECT schema_name AS corpus, rel_id AS id, text
    FROM ({{definition_text}}) JOIN db_relations USING (rel_id)
), asked AS (
    SELECT schema_name AS corpus, rel_id AS question_id, question
    FROM ({{relation_questions}}) JOIN db_relations USING (rel_id))
SELECT question_id AS rel_id, hit_rank, id AS hit_rel_id, score
FROM ({{keyword_ranking}}) WHERE hit_rank <= 5
