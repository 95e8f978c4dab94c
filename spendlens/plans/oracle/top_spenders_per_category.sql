-- top_spenders_per_category: independent SQL statement of the query's result over the raw tables.
WITH p AS (SELECT * FROM pay_history QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY ingested_at) = 1), s AS (SELECT uno, sum(shopping) AS shopping, sum(beauty) AS beauty, sum(transport) AS transport, sum(food) AS food, sum(edu) AS edu, sum(health) AS health, sum(culture) AS culture, sum(utility) AS utility, sum(family) AS family, sum(etc) AS etc FROM p WHERE uno IS NOT NULL GROUP BY uno),
l AS (SELECT uno, category, CAST(amount AS BIGINT) AS amount FROM s UNPIVOT (amount FOR category IN (shopping, beauty, transport, food, edu, health, culture, utility, family, etc)))
SELECT category, CAST(rank AS INT) AS rank, uno, amount FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY amount DESC, uno) AS rank FROM l) WHERE rank <= 10
