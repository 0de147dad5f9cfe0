WITH fused AS (
    SELECT question_id, product_id, k.hit_rank AS keyword_rank, v.hit_rank AS vector_rank,
           coalesce(1 / (60 + k.hit_rank), 0) + coalesce(1 / (60 + v.hit_rank), 0) AS score
    FROM (FROM ({{product_keyword_ranking}}) WHERE hit_rank <= 100) k
    FULL JOIN (FROM ({{product_vector_ranking}}) WHERE hit_rank <= 100) v
        USING (question_id, product_id))
SELECT question_id,
       row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, product_id)::INT
           AS hit_rank, product_id, keyword_rank, vector_rank, score
FROM fused
