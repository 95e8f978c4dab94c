-- category_spend_totals: independent SQL statement of the query's result over the raw tables.
WITH p AS (SELECT * FROM pay_history QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY ingested_at) = 1), l AS (SELECT pay_id, uno, category, amount FROM p UNPIVOT INCLUDE NULLS (amount FOR category IN (shopping, beauty, transport, food, edu, health, culture, utility, family, etc)))
SELECT category, CAST(sum(amount) AS BIGINT) AS amount, count(DISTINCT pay_id) FILTER (WHERE amount > 0) AS n_payments,
       count(DISTINCT uno) FILTER (WHERE amount > 0) AS n_payers FROM l GROUP BY category
