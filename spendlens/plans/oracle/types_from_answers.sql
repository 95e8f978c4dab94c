-- Naive Bayes over questionnaire answers, learned from the users who declared a valid type.
WITH given AS (
  SELECT uno, question, choice FROM (UNPIVOT mbti_answers ON COLUMNS(* EXCLUDE uno) INTO NAME question VALUE choice)
  WHERE choice BETWEEN 0 AND 3),
users AS (
  SELECT u.uno, CASE WHEN regexp_full_match(upper(trim(p.u_mbti)), '[EI][NS][FT][JP]') THEN upper(trim(p.u_mbti)) END AS declared
  FROM (SELECT DISTINCT uno FROM given) u LEFT JOIN person_info p USING (uno)),
examples AS (SELECT declared AS label, question, choice FROM given JOIN users USING (uno) WHERE declared IS NOT NULL),
labels AS (SELECT declared AS label, count(*) AS n FROM users WHERE declared IS NOT NULL GROUP BY declared),
vocabulary AS (SELECT DISTINCT question, choice FROM examples),
cells AS (SELECT label, question, choice, count(*) AS weight FROM examples GROUP BY ALL),
totals AS (SELECT label, count(*) AS weight FROM examples GROUP BY label),
model AS (
  SELECT label, question, choice,
         ln((coalesce(cells.weight, 0) + 1) / (totals.weight + (SELECT count(*) FROM vocabulary))) AS likelihood
  FROM labels JOIN totals USING (label) CROSS JOIN vocabulary LEFT JOIN cells USING (label, question, choice)),
scores AS (
  SELECT g.uno, l.label, ln(any_value(l.n) / (SELECT sum(n) FROM labels)) + sum(coalesce(m.likelihood, 0)) AS score
  FROM given g CROSS JOIN labels l LEFT JOIN model m ON m.label = l.label AND m.question = g.question AND m.choice = g.choice
  GROUP BY g.uno, l.label)
SELECT uno, declared, label AS predicted FROM scores JOIN users USING (uno)
QUALIFY row_number() OVER (PARTITION BY uno ORDER BY round(score, 9) DESC, label) = 1
