WITH usable AS (
    SELECT * FROM (
        SELECT true AS asks, question_id AS id, embedding::DOUBLE[] AS v FROM ({{general_questions}})
        UNION ALL
        SELECT false, id, embedding::DOUBLE[] FROM products)
    WHERE list_count(v) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
), scores AS (
    SELECT q.id AS question_id, p.id AS product_id, list_cosine_similarity(q.v, p.v) AS score
    FROM usable q JOIN usable p ON len(q.v) = len(p.v) WHERE q.asks AND NOT p.asks
)
SELECT question_id,
       row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, product_id)::INT
           AS hit_rank, product_id, score
FROM scores
