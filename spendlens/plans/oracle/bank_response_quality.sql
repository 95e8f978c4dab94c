-- bank_response_quality: independent SQL statement of the query's result over the raw tables.
WITH b AS (SELECT * FROM bank_responses WHERE kind = 'balance' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND json_type(payload, '$.dataHeader.resultCode') = 'VARCHAR' AND json_extract_string(payload, '$.dataHeader.resultCode') = '0000'),
bx AS (SELECT response_id, uno, fetched_at, json_extract_string(payload, '$.dataBody."고객명"') AS customer_name,
  replace(json_extract_string(payload, '$.dataBody."계좌출금가능금액"'), ',', '') AS amt FROM b),
bal AS (SELECT response_id, uno, fetched_at, customer_name, CASE WHEN regexp_full_match(amt, '[+-]?[0-9]+') THEN TRY_CAST(amt AS BIGINT) END AS withdrawable FROM bx), c AS (SELECT * FROM bank_responses WHERE kind = 'credit' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
cx AS (SELECT response_id, uno, fetched_at,
  CASE WHEN regexp_full_match(json_extract_string(payload, '$.standard_date'), '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime(json_extract_string(payload, '$.standard_date'), '%Y.%m.%d') AS DATE) END AS standard_date,
  CASE WHEN json_type(payload, '$.level') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(payload, '$.level') AS INT)
      WHEN json_type(payload, '$.level') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.level'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(payload, '$.level') AS INT) END AS level,
  CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.credit_percentile')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.credit_percentile')) AS DOUBLE) END AS credit_percentile,
  CASE WHEN json_type(payload, '$.grade') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(payload, '$.grade') AS INT)
      WHEN json_type(payload, '$.grade') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.grade'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(payload, '$.grade') AS INT) END AS grade FROM c),
o AS (SELECT r.kind, CASE WHEN r.payload IS NULL THEN 'null_payload'
  WHEN NOT coalesce(json_valid(r.payload), false) OR json_type(r.payload) <> 'OBJECT' THEN 'malformed'
  WHEN r.kind = 'balance' AND NOT coalesce(json_type(r.payload, '$.dataHeader.resultCode') = 'VARCHAR' AND json_extract_string(r.payload, '$.dataHeader.resultCode') = '0000', false) THEN 'error_code'
  WHEN r.kind = 'balance' AND bal.withdrawable IS NULL THEN 'missing_amount'
  WHEN r.kind = 'credit' AND cx.standard_date IS NULL THEN 'bad_date' ELSE 'ok' END AS outcome
  FROM bank_responses r LEFT JOIN bal USING (response_id) LEFT JOIN cx USING (response_id))
SELECT kind, outcome, count(*) AS n FROM o GROUP BY kind, outcome
