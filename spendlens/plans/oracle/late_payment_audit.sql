-- late_payment_audit: independent SQL statement of the query's result over the raw tables.
WITH p AS (SELECT * FROM pay_history QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY ingested_at) = 1) SELECT pay_id, uno, paid_at, ingested_at, (epoch_us(ingested_at) - epoch_us(paid_at)) / 3600000000.0 AS delay_hours FROM p WHERE paid_at IS NOT NULL AND epoch_us(ingested_at) - epoch_us(paid_at) > 24 * 3600000000
