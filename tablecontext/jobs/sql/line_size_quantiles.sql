SELECT table_name, count(*) AS line_count, min(size) AS min_bytes, max(size) AS max_bytes,
       quantile_disc(size, 0.5) AS p50_bytes, quantile_disc(size, 0.9) AS p90_bytes,
       quantile_disc(size, 0.99) AS p99_bytes
FROM (SELECT table_name, (strlen(line) + 1)::INT AS size FROM ({{render_all_tables}}))
GROUP BY table_name
