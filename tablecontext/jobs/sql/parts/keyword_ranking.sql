-- Every match of the relation `asked` in the relation `searched`, ranked by BM25.
WITH counts AS ({{term_counts}}),
lengths AS (SELECT id, sum(f) AS doc_length FROM counts GROUP BY id),
totals AS (
    SELECT corpus, count(*) AS docs, avg(coalesce(doc_length, 0)) AS mean_length
    FROM searched LEFT JOIN lengths USING (id) GROUP BY corpus
), holders AS (SELECT corpus, term, count(*) AS n FROM counts GROUP BY ALL),
wanted AS (
    SELECT DISTINCT corpus, question_id,
           unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}]+')) AS term
    FROM asked
), scores AS (
    SELECT question_id, id,
           sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * doc_length / mean_length))) AS score
    FROM wanted JOIN counts USING (corpus, term) JOIN holders USING (corpus, term)
    JOIN lengths USING (id) JOIN totals USING (corpus)
    GROUP BY ALL
)
SELECT question_id,
       row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, id)::INT
           AS hit_rank, id, score
FROM scores
