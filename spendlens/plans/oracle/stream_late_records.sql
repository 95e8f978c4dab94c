-- Payments that arrived more than 72 hours after they were made, one row for each pay_id.
SELECT DISTINCT *, (epoch_us(ingested_at) - epoch_us(paid_at)) / 3.6e9 AS delay_hours
FROM pay_history
WHERE ingested_at > paid_at + INTERVAL 72 HOUR
