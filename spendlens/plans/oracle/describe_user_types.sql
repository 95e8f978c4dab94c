-- describe_user_types: independent SQL statement of the query's result over the raw tables.
SELECT u.uno, d.mbti, d.description FROM person_info u JOIN mbti_desc d ON d.mbti = u.u_mbti
