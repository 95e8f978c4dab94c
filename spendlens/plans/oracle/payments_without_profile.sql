-- payments_without_profile: independent SQL statement of the query's result over the raw tables.
WITH p AS (SELECT * FROM pay_history QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY ingested_at) = 1) SELECT uno, count(*) AS n_payments, min(paid_at) AS first_paid_at FROM p WHERE uno IS NOT NULL AND uno NOT IN (SELECT uno FROM person_info) GROUP BY uno
