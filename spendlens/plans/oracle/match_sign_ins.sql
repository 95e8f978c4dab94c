-- match_sign_ins: independent SQL statement of the query's result over the raw tables.
SELECT s.attempt_id, s.attempted_at,
  CASE WHEN EXISTS (SELECT 1 FROM person p WHERE p.id = s.id AND p.password_digest = s.password_digest) THEN 'matched'
       WHEN EXISTS (SELECT 1 FROM person p WHERE p.id = s.id) THEN 'wrong_password' ELSE 'unknown_id' END AS outcome,
  (SELECT min(p.uno) FROM person p WHERE p.id = s.id AND p.password_digest = s.password_digest) AS uno
FROM sign_ins s
