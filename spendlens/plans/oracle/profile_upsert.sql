-- profile_upsert: independent SQL statement of the query's result over the raw tables.
WITH t AS (SELECT update_id, uno, submitted_at, is_lessor AS r_is_lessor, favor_place_category AS r_fpc, favor_price_low AS r_low, favor_price_high AS r_high, favor_price_method AS r_fpm, job_category AS r_job,
  CASE WHEN trim(is_lessor, ' ') IN ('', 'undefined') THEN NULL ELSE trim(is_lessor, ' ') END AS is_lessor,
  CASE WHEN trim(u_mbti, ' ') IN ('', 'undefined') THEN NULL ELSE trim(u_mbti, ' ') END AS u_mbti,
  CASE WHEN trim(favor_place_category, ' ') IN ('', 'undefined') THEN NULL ELSE trim(favor_place_category, ' ') END AS fpc,
  CASE WHEN trim(favor_subway, ' ') IN ('', 'undefined') THEN NULL ELSE trim(favor_subway, ' ') END AS favor_subway,
  CASE WHEN trim(favor_price_low, ' ') IN ('', 'undefined') THEN NULL ELSE trim(favor_price_low, ' ') END AS low,
  CASE WHEN trim(favor_price_high, ' ') IN ('', 'undefined') THEN NULL ELSE trim(favor_price_high, ' ') END AS high,
  CASE WHEN trim(favor_price_method, ' ') IN ('', 'undefined') THEN NULL ELSE trim(favor_price_method, ' ') END AS fpm,
  CASE WHEN trim(job_category, ' ') IN ('', 'undefined') THEN NULL ELSE trim(job_category, ' ') END AS job FROM profile_updates),
chk AS (SELECT *,
  CASE WHEN NOT (is_lessor IS NULL OR is_lessor IN ('0', '1')) THEN 'is_lessor'
       WHEN NOT (fpc IS NULL OR (regexp_full_match(fpc, '[+-]?[0-9]+') AND TRY_CAST(fpc AS INT) IS NOT NULL)) THEN 'favor_place_category'
       WHEN NOT (low IS NULL OR (regexp_full_match(low, '[+-]?[0-9]+') AND TRY_CAST(low AS BIGINT) IS NOT NULL)) THEN 'favor_price_low'
       WHEN NOT (high IS NULL OR (regexp_full_match(high, '[+-]?[0-9]+') AND TRY_CAST(high AS BIGINT) IS NOT NULL)) THEN 'favor_price_high'
       WHEN NOT (fpm IS NULL OR (regexp_full_match(fpm, '[+-]?[0-9]+') AND TRY_CAST(fpm AS INT) IS NOT NULL)) THEN 'favor_price_method'
       WHEN NOT (job IS NULL OR (regexp_full_match(job, '[+-]?[0-9]+') AND TRY_CAST(job AS INT) IS NOT NULL)) THEN 'job_category' END AS field FROM t),
acc AS (SELECT * FROM chk WHERE field IS NULL QUALIFY row_number() OVER (PARTITION BY uno ORDER BY submitted_at DESC, update_id DESC) = 1),
merged AS (SELECT coalesce(pi.uno, a.uno) AS uno,
  CASE WHEN a.uno IS NOT NULL THEN CAST(a.is_lessor AS INT) ELSE pi.is_lessor END AS is_lessor,
  CASE WHEN a.uno IS NOT NULL THEN a.u_mbti ELSE pi.u_mbti END AS u_mbti,
  CASE WHEN a.uno IS NOT NULL THEN CAST(a.fpc AS INT) ELSE pi.favor_place_category END AS favor_place_category,
  CASE WHEN a.uno IS NOT NULL THEN a.favor_subway ELSE pi.favor_subway END AS favor_subway,
  CASE WHEN a.uno IS NOT NULL THEN CAST(a.low AS BIGINT) ELSE pi.favor_price_low END AS favor_price_low,
  CASE WHEN a.uno IS NOT NULL THEN CAST(a.high AS BIGINT) ELSE pi.favor_price_high END AS favor_price_high,
  CASE WHEN a.uno IS NOT NULL THEN CAST(a.fpm AS INT) ELSE pi.favor_price_method END AS favor_price_method,
  CASE WHEN a.uno IS NOT NULL THEN CAST(a.job AS INT) ELSE pi.job_category END AS job_category,
  pi.pay_mbti, pi.pay_tendency FROM person_info pi FULL OUTER JOIN acc a ON a.uno = pi.uno) SELECT * FROM merged
