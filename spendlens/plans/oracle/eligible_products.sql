-- eligible_products: independent SQL statement of the query's result over the raw tables.
SELECT u.uno, p.prod_id, coalesce(p.prod_category = 0, false) AS is_loan FROM person_info u JOIN product p ON p.favor_job_category = u.job_category
