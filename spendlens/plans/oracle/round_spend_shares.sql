-- round_spend_shares: independent SQL statement of the query's result over the raw tables.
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
         ELSE '0.' || repeat('0', -e - 1) || CAST(n AS VARCHAR) END END AS txt FROM sig_n), tendency AS (SELECT uno, '{' || string_agg('"' || feature || '":"' || txt || '"', ',' ORDER BY CASE feature WHEN 'shopping' THEN 0 WHEN 'beauty' THEN 1 WHEN 'transport' THEN 2 WHEN 'food' THEN 3 WHEN 'edu' THEN 4 WHEN 'health' THEN 5 WHEN 'culture' THEN 6 WHEN 'utility' THEN 7 WHEN 'family' THEN 8 WHEN 'etc' THEN 9 END) || '}' AS pay_tendency FROM sig GROUP BY uno) SELECT uno, pay_tendency FROM tendency
