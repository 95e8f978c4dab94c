-- ingest_payments: independent SQL statement of the query's result over the raw tables.
SELECT * FROM pay_history WHERE uno IS NOT NULL AND paid_at IS NOT NULL QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY ingested_at) = 1
