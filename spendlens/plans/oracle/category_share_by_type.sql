-- category_share_by_type: independent SQL statement of the query's result over the raw tables.
WITH p AS (SELECT * FROM pay_history QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY ingested_at) = 1),
s AS (SELECT uno, sum(shopping) AS shopping, sum(beauty) AS beauty, sum(transport) AS transport, sum(food) AS food, sum(edu) AS edu, sum(health) AS health, sum(culture) AS culture, sum(utility) AS utility, sum(family) AS family, sum(etc) AS etc FROM p WHERE uno IS NOT NULL GROUP BY uno),
shares AS (SELECT uno, CASE WHEN total <> 0 THEN shopping::DOUBLE / total::DOUBLE END AS shopping, CASE WHEN total <> 0 THEN beauty::DOUBLE / total::DOUBLE END AS beauty, CASE WHEN total <> 0 THEN transport::DOUBLE / total::DOUBLE END AS transport, CASE WHEN total <> 0 THEN food::DOUBLE / total::DOUBLE END AS food, CASE WHEN total <> 0 THEN edu::DOUBLE / total::DOUBLE END AS edu, CASE WHEN total <> 0 THEN health::DOUBLE / total::DOUBLE END AS health, CASE WHEN total <> 0 THEN culture::DOUBLE / total::DOUBLE END AS culture, CASE WHEN total <> 0 THEN utility::DOUBLE / total::DOUBLE END AS utility, CASE WHEN total <> 0 THEN family::DOUBLE / total::DOUBLE END AS family, CASE WHEN total <> 0 THEN etc::DOUBLE / total::DOUBLE END AS etc FROM (SELECT *, shopping + beauty + transport + food + edu + health + culture + utility + family + etc AS total FROM s) x), long_shares AS (SELECT uno, feature, value FROM (SELECT * FROM shares WHERE shopping IS NOT NULL) UNPIVOT (value FOR feature IN (shopping, beauty, transport, food, edu, health, culture, utility, family, etc))), sig_in AS (SELECT uno, feature, value, printf('%.39e', abs(value)) AS s FROM long_shares),
sig_d AS (SELECT *, (CAST(s[1] AS INT) * 10 + CAST(s[3] AS INT) + CASE WHEN CAST(s[4] AS INT) >= 5 THEN 1 ELSE 0 END) AS n0,
                 CAST(split_part(s, 'e', 2) AS INT) AS e0 FROM sig_in),
sig_n AS (SELECT *, CASE WHEN n0 = 100 THEN 10 ELSE n0 END AS n, CASE WHEN n0 = 100 THEN e0 + 1 ELSE e0 END AS e FROM sig_d),
sig AS (SELECT uno, feature, value,
  CASE WHEN value = 0 THEN '0.0' ELSE (CASE WHEN value < 0 THEN '-' ELSE '' END) ||
    CASE WHEN e < -6 OR e >= 2 THEN CAST(n // 10 AS VARCHAR) || '.' || CAST(n % 10 AS VARCHAR) || 'e' || CASE WHEN e < 0 THEN '-' ELSE '+' END || CAST(abs(e) AS VARCHAR)
         WHEN e = 1 THEN CAST(n AS VARCHAR)
         WHEN e = 0 THEN CAST(n // 10 AS VARCHAR) || '.' || CAST(n % 10 AS VARCHAR)
         ELSE '0.' || repeat('0', -e - 1) || CAST(n AS VARCHAR) END END AS txt FROM sig_n), pf AS (SELECT mbti, feature, arg_max(w, pos) AS weight FROM (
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
  LEFT JOIN wsum w ON w.label = l.label AND w.feature = f.feature LEFT JOIN ltot t ON t.label = l.label),
xf AS (SELECT uno, feature, CAST(txt AS DOUBLE) AS value FROM sig),
scored AS (SELECT u.uno, m.label AS cand, any_value(m.log_prior) + sum(coalesce(x.value, 0) * m.log_likelihood) AS score
  FROM (SELECT DISTINCT uno FROM xf) u CROSS JOIN model m
  LEFT JOIN xf x ON x.uno = u.uno AND x.feature = m.feature
  GROUP BY u.uno, m.label),
best AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY uno ORDER BY round(score, 9) DESC, cand) = 1),
pred AS (SELECT uno, cand AS pay_mbti, score FROM best) SELECT pred.pay_mbti, count(*) AS n_users, avg(shares.shopping) AS shopping, avg(shares.beauty) AS beauty, avg(shares.transport) AS transport, avg(shares.food) AS food, avg(shares.edu) AS edu, avg(shares.health) AS health, avg(shares.culture) AS culture, avg(shares.utility) AS utility, avg(shares.family) AS family, avg(shares.etc) AS etc FROM pred JOIN person_info USING (uno) JOIN shares USING (uno) GROUP BY pred.pay_mbti
