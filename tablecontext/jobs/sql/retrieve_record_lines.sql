FROM ({{product_keyword_ranking}}) WHERE hit_rank <= 5
