-- rating_quality_report: independent SQL statement of the query's result over the raw tables.
WITH d AS (SELECT * FROM type_ratings QUALIFY row_number() OVER (PARTITION BY rating_id ORDER BY rated_at) = 1),
r AS (SELECT *, CASE WHEN upper(trim(source_mbti)) IN ('ENFJ','ENFP','ENTJ','ENTP','ESFJ','ESFP','ESTJ','ESTP','INFJ','INFP','INTJ','INTP','ISFJ','ISFP','ISTJ','ISTP') THEN upper(trim(source_mbti)) END AS source, CASE WHEN upper(trim(target_mbti)) IN ('ENFJ','ENFP','ENTJ','ENTP','ESFJ','ESFP','ESTJ','ESTP','INFJ','INFP','INTJ','INTP','ISFJ','ISFP','ISTJ','ISTP') THEN upper(trim(target_mbti)) END AS target,
      NOT coalesce(rate IS NOT NULL AND NOT isnan(rate) AND rate BETWEEN 1 AND 5, false) AS bad_rate FROM d),
v AS (SELECT * FROM r WHERE source IS NOT NULL AND target IS NOT NULL AND NOT bad_rate)
SELECT 'repeated_delivery' AS reason, (SELECT count(*) FROM type_ratings) - (SELECT count(DISTINCT rating_id) FROM type_ratings) AS n
UNION ALL SELECT 'invalid_source', count(*) FILTER (WHERE source IS NULL) FROM r
UNION ALL SELECT 'invalid_target', count(*) FILTER (WHERE target IS NULL) FROM r
UNION ALL SELECT 'invalid_rate', count(*) FILTER (WHERE bad_rate) FROM r
UNION ALL SELECT 'superseded', (SELECT count(*) FROM v) - (SELECT count(*) FROM (SELECT DISTINCT rater_uno, source, target FROM v))
