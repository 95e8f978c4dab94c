-- profile_issue_counts: independent SQL statement of the query's result over the raw tables.
SELECT 'invalid_declared_type' AS issue, count(*) FILTER (WHERE u_mbti IS NULL OR u_mbti NOT IN ('ENFJ','ENFP','ENTJ','ENTP','ESFJ','ESFP','ESTJ','ESTP','INFJ','INFP','INTJ','INTP','ISFJ','ISFP','ISTJ','ISTP')) AS n_users FROM person_info
UNION ALL SELECT 'budget_inverted', count(*) FILTER (WHERE favor_price_low > favor_price_high) FROM person_info
UNION ALL SELECT 'missing_station', count(*) FILTER (WHERE favor_subway IS NULL) FROM person_info
UNION ALL SELECT 'padded_station', count(*) FILTER (WHERE favor_subway <> trim(favor_subway, ' ')) FROM person_info
UNION ALL SELECT 'missing_pay_type', count(*) FILTER (WHERE pay_mbti IS NULL) FROM person_info
