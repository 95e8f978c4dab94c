-- extract_balances: independent SQL statement of the query's result over the raw tables.
WITH b AS (SELECT * FROM bank_responses WHERE kind = 'balance' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND json_type(payload, '$.dataHeader.resultCode') = 'VARCHAR' AND json_extract_string(payload, '$.dataHeader.resultCode') = '0000'),
bx AS (SELECT response_id, uno, fetched_at, json_extract_string(payload, '$.dataBody."고객명"') AS customer_name,
  replace(json_extract_string(payload, '$.dataBody."계좌출금가능금액"'), ',', '') AS amt FROM b),
bal AS (SELECT response_id, uno, fetched_at, customer_name, CASE WHEN regexp_full_match(amt, '[+-]?[0-9]+') THEN TRY_CAST(amt AS BIGINT) END AS withdrawable FROM bx) SELECT * FROM bal
