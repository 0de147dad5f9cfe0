SELECT rel_id, pair_no, source_table AS through_table, array_to_string(own, ',') AS local_columns,
       target_table, array_to_string(theirs, ',') AS target_columns
FROM ({{junction_pairs}})
