SELECT row_id AS id, event_time, line FROM ({{order_lines}})
