-- payment_volume_by_month: independent SQL statement of the query's result over the raw tables.
WITH p AS (SELECT * FROM pay_history QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY ingested_at) = 1) SELECT CAST(date_trunc('month', paid_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n_payments, count(DISTINCT uno) AS n_users,
CAST(sum(coalesce(shopping, 0) + coalesce(beauty, 0) + coalesce(transport, 0) + coalesce(food, 0) + coalesce(edu, 0) + coalesce(health, 0) + coalesce(culture, 0) + coalesce(utility, 0) + coalesce(family, 0) + coalesce(etc, 0)) AS BIGINT) AS amount FROM p WHERE paid_at IS NOT NULL GROUP BY ALL
