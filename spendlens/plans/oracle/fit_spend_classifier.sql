-- fit_spend_classifier: independent SQL statement of the query's result over the raw tables.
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
  LEFT JOIN wsum w ON w.label = l.label AND w.feature = f.feature LEFT JOIN ltot t ON t.label = l.label) SELECT * FROM model
