-- recommend_products: independent SQL statement of the query's result over the raw tables.
WITH c AS (SELECT *, coalesce(prod_category = 0, false) AS loan FROM product WHERE favor_job_category IS NOT NULL),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY favor_job_category, loan ORDER BY prod_id) <= CASE WHEN loan THEN 2 ELSE 1 END),
pk AS (SELECT favor_job_category AS job_category, row_number() OVER (PARTITION BY favor_job_category ORDER BY prod_id) AS pick, prod_id, prod_category FROM k) SELECT u.uno, CAST(pk.pick AS INT) AS pick, pk.prod_id, pk.prod_category FROM person_info u JOIN pk ON pk.job_category = u.job_category
