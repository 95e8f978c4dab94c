-- prototype_features: independent SQL statement of the query's result over the raw tables.
WITH pf AS (SELECT mbti, feature, arg_max(w, pos) AS weight FROM (
  SELECT mbti, cat_1 AS feature, 0.53::DOUBLE AS w, 1 AS pos FROM pay_prototypes UNION ALL
  SELECT mbti, cat_2, 0.33::DOUBLE, 2 FROM pay_prototypes UNION ALL
  SELECT mbti, cat_3, 0.14::DOUBLE, 3 FROM pay_prototypes) GROUP BY mbti, feature) SELECT mbti, feature, weight FROM pf
