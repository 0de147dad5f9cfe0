WITH source_rows AS ({{shop_rows}})
SELECT table_name, label AS source_label, links[place].names[1] AS column_name,
       list_count(link_list[:place])::INT AS link_no, link_list[place] AS target_label
FROM (SELECT table_name, label, links, link_list, generate_subscripts(links, 1) AS place
      FROM ({{shop_lines}}))
WHERE target_label IS NOT NULL
