WITH source_rows AS ({{product_rows}}), asked AS ({{general_questions}}),
searched AS (SELECT 0 AS corpus, row_id AS id, line AS text FROM ({{shop_lines}}))
SELECT question_id, hit_rank, id AS product_id, score, text AS line
FROM ({{keyword_ranking}}) JOIN searched USING (id)
