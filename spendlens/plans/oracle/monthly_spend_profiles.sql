-- monthly_spend_profiles: independent SQL statement of the query's result over the raw tables.
WITH p AS (SELECT * FROM pay_history QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY ingested_at) = 1), s AS (SELECT uno, CAST(date_trunc('month', paid_at AT TIME ZONE 'UTC') AS DATE) AS month, sum(shopping) AS shopping, sum(beauty) AS beauty, sum(transport) AS transport, sum(food) AS food, sum(edu) AS edu, sum(health) AS health, sum(culture) AS culture, sum(utility) AS utility, sum(family) AS family, sum(etc) AS etc FROM p WHERE uno IS NOT NULL AND paid_at IS NOT NULL GROUP BY ALL)
SELECT uno, month, CASE WHEN total <> 0 THEN shopping::DOUBLE / total::DOUBLE END AS shopping, CASE WHEN total <> 0 THEN beauty::DOUBLE / total::DOUBLE END AS beauty, CASE WHEN total <> 0 THEN transport::DOUBLE / total::DOUBLE END AS transport, CASE WHEN total <> 0 THEN food::DOUBLE / total::DOUBLE END AS food, CASE WHEN total <> 0 THEN edu::DOUBLE / total::DOUBLE END AS edu, CASE WHEN total <> 0 THEN health::DOUBLE / total::DOUBLE END AS health, CASE WHEN total <> 0 THEN culture::DOUBLE / total::DOUBLE END AS culture, CASE WHEN total <> 0 THEN utility::DOUBLE / total::DOUBLE END AS utility, CASE WHEN total <> 0 THEN family::DOUBLE / total::DOUBLE END AS family, CASE WHEN total <> 0 THEN etc::DOUBLE / total::DOUBLE END AS etc FROM (SELECT *, shopping + beauty + transport + food + edu + health + culture + utility + family + etc AS total FROM s) x
