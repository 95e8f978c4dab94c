-- asymmetric_type_pairs: independent SQL statement of the query's result over the raw tables.
WITH r AS (SELECT *, CASE WHEN upper(trim(source_mbti)) IN ('ENFJ','ENFP','ENTJ','ENTP','ESFJ','ESFP','ESTJ','ESTP','INFJ','INFP','INTJ','INTP','ISFJ','ISFP','ISTJ','ISTP') THEN upper(trim(source_mbti)) END AS source, CASE WHEN upper(trim(target_mbti)) IN ('ENFJ','ENFP','ENTJ','ENTP','ESFJ','ESFP','ESTJ','ESTP','INFJ','INFP','INTJ','INTP','ISFJ','ISFP','ISTJ','ISTP') THEN upper(trim(target_mbti)) END AS target FROM type_ratings),
v AS (SELECT * FROM r WHERE source IS NOT NULL AND target IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate) AND rate BETWEEN 1 AND 5),
latest AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY rater_uno, source, target ORDER BY rated_at DESC, rating_id DESC) = 1),
pairs AS (SELECT source, target, avg(rate) AS rate, count(*) AS n_raters FROM latest GROUP BY source, target) SELECT a.source AS a, a.target AS b, a.rate AS rate_ab, b.rate AS rate_ba, a.rate - b.rate AS diff FROM pairs a JOIN pairs b ON a.source = b.target AND a.target = b.source WHERE a.source < a.target AND abs(a.rate - b.rate) > 1e-9
