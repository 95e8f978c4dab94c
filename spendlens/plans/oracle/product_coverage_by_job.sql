-- product_coverage_by_job: independent SQL statement of the query's result over the raw tables.
WITH u AS (SELECT job_category, count(*) AS n_users FROM person_info WHERE job_category IS NOT NULL GROUP BY job_category),
p AS (SELECT favor_job_category AS job_category, count(*) FILTER (WHERE coalesce(prod_category = 0, false)) AS n_loans, count(*) FILTER (WHERE NOT coalesce(prod_category = 0, false)) AS n_others FROM product GROUP BY favor_job_category)
SELECT u.job_category, u.n_users, coalesce(p.n_loans, 0) AS n_loans, coalesce(p.n_others, 0) AS n_others, CAST(least(coalesce(p.n_loans, 0), 2) + least(coalesce(p.n_others, 0), 1) AS INT) AS picks FROM u LEFT JOIN p USING (job_category)
