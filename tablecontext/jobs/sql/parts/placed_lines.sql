-- The relation `lines` with row numbers and documents, under the one row of `sizes`. Each line
-- learns where a document starting at it would end, and those jumps are followed per batch.
WITH RECURSIVE numbered AS (
    SELECT lines.*, budget, strlen(line) + 1 AS line_bytes,
           row_number() OVER (PARTITION BY table_name ORDER BY
               if(time_column IS NULL, NULL, row_time) NULLS LAST, row_id, second_key, line) AS n,
           (n - 1) // batch_size AS batch_no
    FROM lines, sizes
), summed AS (
    SELECT table_name, batch_no, n, budget, line_bytes,
           sum(line_bytes) OVER (PARTITION BY table_name, batch_no ORDER BY n)::BIGINT AS upto
    FROM numbered
), jumps AS MATERIALIZED (
    SELECT a.table_name, a.batch_no, a.n, greatest(b.n, a.n) + 1 AS next_start
    FROM summed a ASOF LEFT JOIN summed b
      ON a.table_name = b.table_name AND a.batch_no = b.batch_no
     AND a.upto - a.line_bytes + a.budget >= b.upto
), starts AS (
    SELECT table_name, batch_no, min(n) AS n FROM summed GROUP BY ALL
    UNION ALL
    SELECT table_name, batch_no, next_start FROM starts JOIN jumps USING (table_name, batch_no, n)
)
SELECT numbered.*, count(opens) OVER (PARTITION BY table_name ORDER BY n) - 1 AS doc_index
FROM numbered LEFT JOIN (SELECT *, true AS opens FROM starts) USING (table_name, batch_no, n)
