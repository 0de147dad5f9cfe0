FROM ({{fused_ranking}}) WHERE hit_rank <= 5
