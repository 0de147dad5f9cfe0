WITH source_rows AS ({{shop_rows}})
SELECT table_name, column_name, count(*) AS links, count(label) AS resolved,
       count(*) - count(label) AS dangling,
       count(DISTINCT target_label) FILTER (label IS NULL) AS missing_targets,
       min(target_label) FILTER (label IS NULL) AS first_missing
FROM ({{shop_links}})
LEFT JOIN (SELECT DISTINCT label FROM ({{shop_lines}})) ON label = target_label
GROUP BY ALL
