-- The opening of `text` on one line.
left(regexp_replace(text, {{white_space}}, ' ', 'g'), 140)
