-- extract_credit_records: independent SQL statement of the query's result over the raw tables.
WITH c AS (SELECT * FROM bank_responses WHERE kind = 'credit' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
cx AS (SELECT response_id, uno, fetched_at,
  CASE WHEN regexp_full_match(json_extract_string(payload, '$.standard_date'), '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime(json_extract_string(payload, '$.standard_date'), '%Y.%m.%d') AS DATE) END AS standard_date,
  CASE WHEN json_type(payload, '$.level') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(payload, '$.level') AS INT)
      WHEN json_type(payload, '$.level') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.level'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(payload, '$.level') AS INT) END AS level,
  CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.credit_percentile')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(payload, '$.credit_percentile')) AS DOUBLE) END AS credit_percentile,
  CASE WHEN json_type(payload, '$.grade') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(payload, '$.grade') AS INT)
      WHEN json_type(payload, '$.grade') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.grade'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(payload, '$.grade') AS INT) END AS grade FROM c) SELECT * FROM cx
