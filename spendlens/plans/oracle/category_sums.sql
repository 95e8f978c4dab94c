-- category_sums: independent SQL statement of the query's result over the raw tables.
WITH p AS (SELECT * FROM pay_history QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY ingested_at) = 1), s AS (SELECT uno, CAST(sum(shopping) AS BIGINT) AS shopping, CAST(sum(beauty) AS BIGINT) AS beauty, CAST(sum(transport) AS BIGINT) AS transport, CAST(sum(food) AS BIGINT) AS food, CAST(sum(edu) AS BIGINT) AS edu, CAST(sum(health) AS BIGINT) AS health, CAST(sum(culture) AS BIGINT) AS culture, CAST(sum(utility) AS BIGINT) AS utility, CAST(sum(family) AS BIGINT) AS family, CAST(sum(etc) AS BIGINT) AS etc FROM p WHERE uno IS NOT NULL GROUP BY uno) SELECT *, shopping + beauty + transport + food + edu + health + culture + utility + family + etc AS total FROM s
