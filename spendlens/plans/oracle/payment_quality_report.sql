-- payment_quality_report: independent SQL statement of the query's result over the raw tables.
WITH p AS (SELECT * FROM pay_history QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY ingested_at) = 1),
f AS (SELECT p.*, pi.uno AS known FROM p LEFT JOIN (SELECT DISTINCT uno FROM person_info) pi ON pi.uno = p.uno)
SELECT 'repeated_delivery' AS reason, (SELECT count(*) FROM pay_history) - (SELECT count(DISTINCT pay_id) FROM pay_history) AS n
UNION ALL SELECT 'null_uno', count(*) FILTER (WHERE uno IS NULL) FROM f
UNION ALL SELECT 'null_paid_at', count(*) FILTER (WHERE paid_at IS NULL) FROM f
UNION ALL SELECT 'unknown_user', count(*) FILTER (WHERE uno IS NOT NULL AND known IS NULL) FROM f
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE shopping IS NULL OR beauty IS NULL OR transport IS NULL OR food IS NULL OR edu IS NULL OR health IS NULL OR culture IS NULL OR utility IS NULL OR family IS NULL OR etc IS NULL) FROM f
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE shopping < 0 OR beauty < 0 OR transport < 0 OR food < 0 OR edu < 0 OR health < 0 OR culture < 0 OR utility < 0 OR family < 0 OR etc < 0) FROM f
UNION ALL SELECT 'all_zero', count(*) FILTER (WHERE shopping = 0 AND beauty = 0 AND transport = 0 AND food = 0 AND edu = 0 AND health = 0 AND culture = 0 AND utility = 0 AND family = 0 AND etc = 0) FROM f
UNION ALL SELECT 'late', count(*) FILTER (WHERE paid_at IS NOT NULL AND epoch_us(ingested_at) - epoch_us(paid_at) > 24 * 3600000000) FROM f
