-- profile_history: independent SQL statement of the query's result over the raw tables.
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
acc AS (SELECT * FROM chk WHERE field IS NULL QUALIFY row_number() OVER (PARTITION BY uno, submitted_at ORDER BY update_id DESC) = 1),
said AS (SELECT uno, NULL::TIMESTAMP AS since, is_lessor, u_mbti, favor_place_category, favor_subway, favor_price_low, favor_price_high, favor_price_method, job_category FROM person_info
  UNION ALL SELECT uno, submitted_at, CAST(is_lessor AS INT), u_mbti, CAST(fpc AS INT), favor_subway, CAST(low AS BIGINT), CAST(high AS BIGINT), CAST(fpm AS INT), CAST(job AS INT) FROM acc),
numbered AS (SELECT *, row_number() OVER (PARTITION BY uno ORDER BY since NULLS FIRST) AS n FROM said),
news AS (SELECT a.* FROM numbered a LEFT JOIN numbered b ON b.uno = a.uno AND b.n = a.n - 1
  WHERE b.uno IS NULL OR a.is_lessor IS DISTINCT FROM b.is_lessor OR a.u_mbti IS DISTINCT FROM b.u_mbti
    OR a.favor_place_category IS DISTINCT FROM b.favor_place_category OR a.favor_subway IS DISTINCT FROM b.favor_subway
    OR a.favor_price_low IS DISTINCT FROM b.favor_price_low OR a.favor_price_high IS DISTINCT FROM b.favor_price_high
    OR a.favor_price_method IS DISTINCT FROM b.favor_price_method OR a.job_category IS DISTINCT FROM b.job_category)
SELECT uno, CAST(row_number() OVER (PARTITION BY uno ORDER BY n) AS INT) AS version, since AS valid_from,
  lead(since) OVER (PARTITION BY uno ORDER BY n) AS valid_to,
  is_lessor, u_mbti, favor_place_category, favor_subway, favor_price_low, favor_price_high, favor_price_method, job_category
FROM news
