-- recommend_products_varied: independent SQL statement of the query's result over the raw tables.
SELECT u.uno, CAST(pk.pick AS INT) AS pick, pk.prod_id, pk.prod_category FROM (SELECT * FROM person_info WHERE uno % 6 = 0 AND ((uno // 6) % 2 = 0) = true) u
  JOIN (WITH c AS (SELECT *, coalesce(prod_category = 0, false) AS loan FROM product WHERE favor_job_category IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY favor_job_category, loan ORDER BY prod_id DESC NULLS LAST, prod_id) <= CASE WHEN loan THEN 2 ELSE 1 END),
pk AS (SELECT favor_job_category AS job_category, row_number() OVER (PARTITION BY favor_job_category ORDER BY prod_id DESC NULLS LAST, prod_id) AS pick, prod_id, prod_category FROM k) SELECT * FROM pk) pk ON pk.job_category = u.job_category
UNION ALL
SELECT u.uno, CAST(pk.pick AS INT) AS pick, pk.prod_id, pk.prod_category FROM (SELECT * FROM person_info WHERE uno % 6 = 0 AND ((uno // 6) % 2 = 0) = false) u
  JOIN (WITH c AS (SELECT *, coalesce(prod_category = 0, false) AS loan FROM product WHERE favor_job_category IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY favor_job_category, loan ORDER BY prod_id ASC NULLS FIRST, prod_id) <= CASE WHEN loan THEN 2 ELSE 1 END),
pk AS (SELECT favor_job_category AS job_category, row_number() OVER (PARTITION BY favor_job_category ORDER BY prod_id ASC NULLS FIRST, prod_id) AS pick, prod_id, prod_category FROM k) SELECT * FROM pk) pk ON pk.job_category = u.job_category
UNION ALL
SELECT u.uno, CAST(pk.pick AS INT) AS pick, pk.prod_id, pk.prod_category FROM (SELECT * FROM person_info WHERE uno % 6 = 1 AND ((uno // 6) % 2 = 0) = true) u
  JOIN (WITH c AS (SELECT *, coalesce(prod_category = 0, false) AS loan FROM product WHERE favor_job_category IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY favor_job_category, loan ORDER BY prod_category DESC NULLS LAST, prod_id) <= CASE WHEN loan THEN 2 ELSE 1 END),
pk AS (SELECT favor_job_category AS job_category, row_number() OVER (PARTITION BY favor_job_category ORDER BY prod_category DESC NULLS LAST, prod_id) AS pick, prod_id, prod_category FROM k) SELECT * FROM pk) pk ON pk.job_category = u.job_category
UNION ALL
SELECT u.uno, CAST(pk.pick AS INT) AS pick, pk.prod_id, pk.prod_category FROM (SELECT * FROM person_info WHERE uno % 6 = 1 AND ((uno // 6) % 2 = 0) = false) u
  JOIN (WITH c AS (SELECT *, coalesce(prod_category = 0, false) AS loan FROM product WHERE favor_job_category IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY favor_job_category, loan ORDER BY prod_category ASC NULLS FIRST, prod_id) <= CASE WHEN loan THEN 2 ELSE 1 END),
pk AS (SELECT favor_job_category AS job_category, row_number() OVER (PARTITION BY favor_job_category ORDER BY prod_category ASC NULLS FIRST, prod_id) AS pick, prod_id, prod_category FROM k) SELECT * FROM pk) pk ON pk.job_category = u.job_category
UNION ALL
SELECT u.uno, CAST(pk.pick AS INT) AS pick, pk.prod_id, pk.prod_category FROM (SELECT * FROM person_info WHERE uno % 6 = 2 AND ((uno // 6) % 2 = 0) = true) u
  JOIN (WITH c AS (SELECT *, coalesce(prod_category = 0, false) AS loan FROM product WHERE favor_job_category IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY favor_job_category, loan ORDER BY prod_name DESC NULLS LAST, prod_id) <= CASE WHEN loan THEN 2 ELSE 1 END),
pk AS (SELECT favor_job_category AS job_category, row_number() OVER (PARTITION BY favor_job_category ORDER BY prod_name DESC NULLS LAST, prod_id) AS pick, prod_id, prod_category FROM k) SELECT * FROM pk) pk ON pk.job_category = u.job_category
UNION ALL
SELECT u.uno, CAST(pk.pick AS INT) AS pick, pk.prod_id, pk.prod_category FROM (SELECT * FROM person_info WHERE uno % 6 = 2 AND ((uno // 6) % 2 = 0) = false) u
  JOIN (WITH c AS (SELECT *, coalesce(prod_category = 0, false) AS loan FROM product WHERE favor_job_category IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY favor_job_category, loan ORDER BY prod_name ASC NULLS FIRST, prod_id) <= CASE WHEN loan THEN 2 ELSE 1 END),
pk AS (SELECT favor_job_category AS job_category, row_number() OVER (PARTITION BY favor_job_category ORDER BY prod_name ASC NULLS FIRST, prod_id) AS pick, prod_id, prod_category FROM k) SELECT * FROM pk) pk ON pk.job_category = u.job_category
UNION ALL
SELECT u.uno, CAST(pk.pick AS INT) AS pick, pk.prod_id, pk.prod_category FROM (SELECT * FROM person_info WHERE uno % 6 = 3 AND ((uno // 6) % 2 = 0) = true) u
  JOIN (WITH c AS (SELECT *, coalesce(prod_category = 0, false) AS loan FROM product WHERE favor_job_category IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY favor_job_category, loan ORDER BY favor_job_category DESC NULLS LAST, prod_id) <= CASE WHEN loan THEN 2 ELSE 1 END),
pk AS (SELECT favor_job_category AS job_category, row_number() OVER (PARTITION BY favor_job_category ORDER BY favor_job_category DESC NULLS LAST, prod_id) AS pick, prod_id, prod_category FROM k) SELECT * FROM pk) pk ON pk.job_category = u.job_category
UNION ALL
SELECT u.uno, CAST(pk.pick AS INT) AS pick, pk.prod_id, pk.prod_category FROM (SELECT * FROM person_info WHERE uno % 6 = 3 AND ((uno // 6) % 2 = 0) = false) u
  JOIN (WITH c AS (SELECT *, coalesce(prod_category = 0, false) AS loan FROM product WHERE favor_job_category IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY favor_job_category, loan ORDER BY favor_job_category ASC NULLS FIRST, prod_id) <= CASE WHEN loan THEN 2 ELSE 1 END),
pk AS (SELECT favor_job_category AS job_category, row_number() OVER (PARTITION BY favor_job_category ORDER BY favor_job_category ASC NULLS FIRST, prod_id) AS pick, prod_id, prod_category FROM k) SELECT * FROM pk) pk ON pk.job_category = u.job_category
UNION ALL
SELECT u.uno, CAST(pk.pick AS INT) AS pick, pk.prod_id, pk.prod_category FROM (SELECT * FROM person_info WHERE uno % 6 = 4 AND ((uno // 6) % 2 = 0) = true) u
  JOIN (WITH c AS (SELECT *, coalesce(prod_category = 0, false) AS loan FROM product WHERE favor_job_category IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY favor_job_category, loan ORDER BY price_str DESC NULLS LAST, prod_id) <= CASE WHEN loan THEN 2 ELSE 1 END),
pk AS (SELECT favor_job_category AS job_category, row_number() OVER (PARTITION BY favor_job_category ORDER BY price_str DESC NULLS LAST, prod_id) AS pick, prod_id, prod_category FROM k) SELECT * FROM pk) pk ON pk.job_category = u.job_category
UNION ALL
SELECT u.uno, CAST(pk.pick AS INT) AS pick, pk.prod_id, pk.prod_category FROM (SELECT * FROM person_info WHERE uno % 6 = 4 AND ((uno // 6) % 2 = 0) = false) u
  JOIN (WITH c AS (SELECT *, coalesce(prod_category = 0, false) AS loan FROM product WHERE favor_job_category IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY favor_job_category, loan ORDER BY price_str ASC NULLS FIRST, prod_id) <= CASE WHEN loan THEN 2 ELSE 1 END),
pk AS (SELECT favor_job_category AS job_category, row_number() OVER (PARTITION BY favor_job_category ORDER BY price_str ASC NULLS FIRST, prod_id) AS pick, prod_id, prod_category FROM k) SELECT * FROM pk) pk ON pk.job_category = u.job_category
UNION ALL
SELECT u.uno, CAST(pk.pick AS INT) AS pick, pk.prod_id, pk.prod_category FROM (SELECT * FROM person_info WHERE uno % 6 = 5 AND ((uno // 6) % 2 = 0) = true) u
  JOIN (WITH c AS (SELECT *, coalesce(prod_category = 0, false) AS loan FROM product WHERE favor_job_category IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY favor_job_category, loan ORDER BY url DESC NULLS LAST, prod_id) <= CASE WHEN loan THEN 2 ELSE 1 END),
pk AS (SELECT favor_job_category AS job_category, row_number() OVER (PARTITION BY favor_job_category ORDER BY url DESC NULLS LAST, prod_id) AS pick, prod_id, prod_category FROM k) SELECT * FROM pk) pk ON pk.job_category = u.job_category
UNION ALL
SELECT u.uno, CAST(pk.pick AS INT) AS pick, pk.prod_id, pk.prod_category FROM (SELECT * FROM person_info WHERE uno % 6 = 5 AND ((uno // 6) % 2 = 0) = false) u
  JOIN (WITH c AS (SELECT *, coalesce(prod_category = 0, false) AS loan FROM product WHERE favor_job_category IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY favor_job_category, loan ORDER BY url ASC NULLS FIRST, prod_id) <= CASE WHEN loan THEN 2 ELSE 1 END),
pk AS (SELECT favor_job_category AS job_category, row_number() OVER (PARTITION BY favor_job_category ORDER BY url ASC NULLS FIRST, prod_id) AS pick, prod_id, prod_category FROM k) SELECT * FROM pk) pk ON pk.job_category = u.job_category
