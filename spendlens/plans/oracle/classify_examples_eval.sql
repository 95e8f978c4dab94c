-- classify_examples_eval: independent SQL statement of the query's result over the raw tables.
WITH pf AS (SELECT mbti, feature, arg_max(w, pos) AS weight FROM (
  SELECT mbti, cat_1 AS feature, 0.53::DOUBLE AS w, 1 AS pos FROM pay_prototypes UNION ALL
  SELECT mbti, cat_2, 0.33::DOUBLE, 2 FROM pay_prototypes UNION ALL
  SELECT mbti, cat_3, 0.14::DOUBLE, 3 FROM pay_prototypes) GROUP BY mbti, feature),
ew AS (SELECT mbti AS label, feature, weight FROM pf),
en AS (SELECT mbti AS label, count(*) AS n FROM pay_prototypes GROUP BY mbti), wsum AS (SELECT label, feature, sum(weight) AS weight FROM ew GROUP BY label, feature),
nlab AS (SELECT label, sum(n) AS n_examples FROM en GROUP BY label),
vocab AS (SELECT DISTINCT feature FROM wsum),
vsize AS (SELECT count(*) AS v FROM vocab),
ltot AS (SELECT label, sum(weight) AS label_weight FROM wsum GROUP BY label),
nall AS (SELECT sum(n_examples) AS n_all FROM nlab),
model AS (SELECT l.label, f.feature, coalesce(w.weight, 0)::DOUBLE AS weight, coalesce(t.label_weight, 0)::DOUBLE AS label_weight,
  l.n_examples::BIGINT AS n_examples, ln(l.n_examples / nall.n_all) AS log_prior,
  ln((coalesce(w.weight, 0) + 1) / (coalesce(t.label_weight, 0) + vsize.v)) AS log_likelihood
  FROM nlab l CROSS JOIN vocab f CROSS JOIN vsize CROSS JOIN nall
  LEFT JOIN wsum w ON w.label = l.label AND w.feature = f.feature LEFT JOIN ltot t ON t.label = l.label), ex AS (SELECT example_id, CASE WHEN upper(trim(s_mbti)) IN ('ENFJ','ENFP','ENTJ','ENTP','ESFJ','ESFP','ESTJ','ESTP','INFJ','INFP','INTJ','INTP','ISFJ','ISFP','ISTJ','ISTP') THEN upper(trim(s_mbti)) END AS label, d FROM pay_examples),
ok AS (SELECT * FROM ex WHERE label IS NOT NULL AND json_valid(d) AND json_type(d) = 'OBJECT'),
kv AS (SELECT example_id, label, unnest(json_keys(d)) AS k, d FROM ok),
kvt AS (SELECT example_id, label, k, json_type(d, '$."' || k || '"') AS t, json_extract(d, '$."' || k || '"') AS val FROM kv),
acc AS (SELECT example_id FROM kvt GROUP BY example_id
        HAVING bool_and(t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AND sum(CASE WHEN k IN ('shopping', 'beauty', 'transport', 'food', 'edu', 'health', 'culture', 'utility', 'family', 'etc') THEN 1 ELSE 0 END) > 0),
feats AS (SELECT kvt.example_id, label, k AS feature, CAST(val AS DOUBLE) AS value FROM kvt JOIN acc USING (example_id)
          WHERE k IN ('shopping', 'beauty', 'transport', 'food', 'edu', 'health', 'culture', 'utility', 'family', 'etc')),
xf AS (SELECT example_id, feature, value FROM feats),
scored AS (SELECT u.example_id, m.label AS cand, any_value(m.log_prior) + sum(coalesce(x.value, 0) * m.log_likelihood) AS score
  FROM (SELECT DISTINCT example_id FROM xf) u CROSS JOIN model m
  LEFT JOIN xf x ON x.example_id = u.example_id AND x.feature = m.feature
  GROUP BY u.example_id, m.label),
best AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY example_id ORDER BY round(score, 9) DESC, cand) = 1)
SELECT e.label, count(*) AS n_examples, count(*) FILTER (WHERE b.cand = e.label) AS n_correct, count(*) FILTER (WHERE b.cand = e.label) / count(*) AS accuracy
FROM best b JOIN (SELECT DISTINCT example_id, label FROM feats) e USING (example_id) GROUP BY e.label
