-- The double `x` in the fewest digits.
CASE WHEN x = 0 THEN '0'
     WHEN isnan(x) THEN 'NaN'
     WHEN isinf(x) THEN replace(x::VARCHAR, 'inf', 'Infinity')
     WHEN abs(x) < 1e-6 OR abs(x) >= 1e21 THEN regexp_replace(x::VARCHAR, 'e([+-])0?', 'e\1')
     WHEN abs(x) < 1e-4 THEN rtrim(x::VARCHAR::DECIMAL(38, 24)::VARCHAR, '0')
     WHEN abs(x) >= 1e16 THEN x::VARCHAR::DECIMAL(38, 0)::VARCHAR
     ELSE regexp_replace(x::VARCHAR, '\.0$', '') END
