WITH places AS (
    SELECT unnest(['keyword', 'vector', 'fusion']) AS ranking,
           unnest([keyword_rank, vector_rank, hit_rank]) AS place
    FROM ({{general_questions}}) q
    LEFT JOIN ({{fused_ranking}}) f
        ON f.question_id = q.question_id AND product_id = opened_product_id
    WHERE opened_product_id IS NOT NULL)
SELECT ranking, count(*) AS questions, count(*) FILTER (place = 1) / count(*) AS first_rate,
       count(*) FILTER (place <= 5) / count(*) AS hit_rate,
       avg(coalesce(1 / place, 0)) AS mean_reciprocal_rank
FROM places GROUP BY ranking
