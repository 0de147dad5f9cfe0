-- The five best documents of the relation `items` for each question in the relation `asked`.
WITH searched AS (SELECT 0 AS corpus, id, text FROM items WHERE collection IS NULL)
FROM ({{keyword_ranking}}) WHERE hit_rank <= 5
