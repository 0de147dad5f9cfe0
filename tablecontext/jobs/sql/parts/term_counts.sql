-- How often each term occurs in each row of the relation `searched`.
SELECT corpus, id, term, count(*) AS f
FROM (SELECT corpus, id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term
      FROM searched)
GROUP BY ALL
