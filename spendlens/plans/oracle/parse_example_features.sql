-- parse_example_features: independent SQL statement of the query's result over the raw tables.
WITH ex AS (SELECT example_id, CASE WHEN upper(trim(s_mbti)) IN ('ENFJ','ENFP','ENTJ','ENTP','ESFJ','ESFP','ESTJ','ESTP','INFJ','INFP','INTJ','INTP','ISFJ','ISFP','ISTJ','ISTP') THEN upper(trim(s_mbti)) END AS label, d FROM pay_examples),
ok AS (SELECT * FROM ex WHERE label IS NOT NULL AND json_valid(d) AND json_type(d) = 'OBJECT'),
kv AS (SELECT example_id, label, unnest(json_keys(d)) AS k, d FROM ok),
kvt AS (SELECT example_id, label, k, json_type(d, '$."' || k || '"') AS t, json_extract(d, '$."' || k || '"') AS val FROM kv),
acc AS (SELECT example_id FROM kvt GROUP BY example_id
        HAVING bool_and(t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AND sum(CASE WHEN k IN ('shopping', 'beauty', 'transport', 'food', 'edu', 'health', 'culture', 'utility', 'family', 'etc') THEN 1 ELSE 0 END) > 0),
feats AS (SELECT kvt.example_id, label, k AS feature, CAST(val AS DOUBLE) AS value FROM kvt JOIN acc USING (example_id)
          WHERE k IN ('shopping', 'beauty', 'transport', 'food', 'edu', 'health', 'culture', 'utility', 'family', 'etc')) SELECT example_id, label, feature, value FROM feats
