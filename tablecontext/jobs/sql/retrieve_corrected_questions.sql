WITH items AS ({{corpus_items}}), vocabulary AS ({{term_index}}),
typed AS (
    SELECT question_id, unnest(terms) AS word, generate_subscripts(terms, 1) AS place
    FROM (SELECT question_id, regexp_extract_all(lower(question), '[\p{L}\p{N}]+') AS terms
          FROM ({{general_questions}}))
), suspects AS (
    SELECT DISTINCT word, unnest(range(1, length(word) + 2)) AS i
    FROM typed ANTI JOIN vocabulary ON word = term WHERE regexp_full_match(word, '\p{L}{3,}')
), replacements AS (
    SELECT word, first(term ORDER BY document_count DESC, term) AS replacement
    FROM suspects JOIN vocabulary ON abs(length(word) - length(term)) <= 1
    WHERE regexp_matches(term, '\p{L}') AND starts_with(term, word[:i - 1])
      AND (term[i:] IN (word[i + 1:], word[i + 1] || word[i] || word[i + 2:])
           OR term[i + 1:] IN (word[i:], word[i + 1:]))
    GROUP BY word
), asked AS (
    SELECT 0 AS corpus, question_id, count(replacement)::INT AS corrections,
           string_agg(coalesce(replacement, word), ' ' ORDER BY place) AS question
    FROM typed LEFT JOIN replacements USING (word) GROUP BY question_id
)
SELECT question_id, hit_rank, id, score, question AS corrected, corrections
FROM ({{document_hits}}) JOIN asked USING (question_id)
