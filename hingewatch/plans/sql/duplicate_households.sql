SELECT household_id, count(*) AS listings, count(DISTINCT region) AS regions
FROM raw_households GROUP BY household_id HAVING count(*) > 1
