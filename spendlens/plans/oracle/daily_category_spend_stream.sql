-- daily_category_spend_stream: independent SQL statement of the query's result over the raw tables.
WITH p AS (SELECT * FROM pay_history QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY ingested_at) = 1), ok AS (SELECT * FROM p WHERE paid_at IS NOT NULL AND epoch_us(ingested_at) - epoch_us(paid_at) <= 72 * 3600000000),
l AS (SELECT CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS day, category, amount FROM ok UNPIVOT INCLUDE NULLS (amount FOR category IN (shopping, beauty, transport, food, edu, health, culture, utility, family, etc)))
SELECT day, category, CAST(sum(amount) AS BIGINT) AS amount, count(*) FILTER (WHERE amount > 0) AS n_payments FROM l GROUP BY day, category
