-- parse_stored_tendencies: independent SQL statement of the query's result over the raw tables.
WITH o AS (SELECT uno, pay_tendency FROM person_info WHERE json_valid(pay_tendency) AND json_type(pay_tendency) = 'OBJECT'),
k AS (SELECT uno, unnest(json_keys(pay_tendency)) AS feature, pay_tendency FROM o),
v AS (SELECT uno, feature, trim(json_extract_string(pay_tendency, '$."' || feature || '"')) AS txt FROM k)
SELECT uno, feature, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(txt AS DOUBLE) END AS value FROM v
