-- station_supply_demand: independent SQL statement of the query's result over the raw tables.
WITH ps AS (SELECT NULLIF(trim(favor_subway, ' '), '') AS station, is_lessor FROM person_info),
ls AS (SELECT DISTINCT place_id, station FROM (SELECT place_id, NULLIF(trim(subway_1, ' '), '') AS station FROM place UNION ALL SELECT place_id, NULLIF(trim(subway_2, ' '), '') FROM place UNION ALL SELECT place_id, NULLIF(trim(subway_3, ' '), '') FROM place) WHERE station IS NOT NULL),
st AS (SELECT station FROM ps WHERE station IS NOT NULL UNION SELECT station FROM ls)
SELECT st.station, (SELECT count(*) FROM ps WHERE ps.station = st.station AND ps.is_lessor = 1) AS n_seekers, (SELECT count(*) FROM ls WHERE ls.station = st.station) AS n_listings FROM st
