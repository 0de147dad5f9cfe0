SELECT table_name, column_name, count(*) FILTER (chars IS NULL) AS null_values,
       count(*) FILTER (chars = 0) AS omitted_values, count(*) FILTER (chars > 400) AS cut_values,
       count(*) FILTER (chars BETWEEN 1 AND 400) AS whole_values,
       coalesce(sum(chars - 400) FILTER (chars > 400), 0)::BIGINT AS lost_chars
FROM (SELECT table_name, unnest(names) AS column_name,
             unnest([length({{normalised_text}}) FOR raw IN raws]) AS chars
      FROM ({{shop_rows}}))
GROUP BY ALL
