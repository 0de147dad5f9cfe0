-- The list `raws` with every text normalised and capped.
[CASE WHEN length(t) > 400 THEN left(t, 400) || '...' WHEN t <> '' THEN t END
 FOR t IN [{{normalised_text}} FOR raw IN raws]]
