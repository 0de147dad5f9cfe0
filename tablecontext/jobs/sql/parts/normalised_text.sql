-- The text `raw` with its white space normalised.
trim(regexp_replace(raw, {{white_space}}, ' ', 'g'), ' ')
