-- owner_listing_stats: independent SQL statement of the query's result over the raw tables.
SELECT p.uno AS owner_uno, count(*) AS n_listings, count(price) AS n_priced, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price, any_value(pi.is_lessor) AS is_lessor FROM place p LEFT JOIN person_info pi ON pi.uno = p.uno GROUP BY p.uno
