-- clean_type_ratings: independent SQL statement of the query's result over the raw tables.
WITH d AS (SELECT * FROM type_ratings QUALIFY row_number() OVER (PARTITION BY rating_id ORDER BY rated_at) = 1),
r AS (SELECT *, CASE WHEN upper(trim(source_mbti)) IN ('ENFJ','ENFP','ENTJ','ENTP','ESFJ','ESFP','ESTJ','ESTP','INFJ','INFP','INTJ','INTP','ISFJ','ISFP','ISTJ','ISTP') THEN upper(trim(source_mbti)) END AS source, CASE WHEN upper(trim(target_mbti)) IN ('ENFJ','ENFP','ENTJ','ENTP','ESFJ','ESFP','ESTJ','ESTP','INFJ','INFP','INTJ','INTP','ISFJ','ISFP','ISTJ','ISTP') THEN upper(trim(target_mbti)) END AS target FROM d)
SELECT rating_id, rater_uno, source, target, rate, rated_at FROM r WHERE source IS NOT NULL AND target IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate) AND rate BETWEEN 1 AND 5
