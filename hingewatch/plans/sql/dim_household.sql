SELECT household_id AS household_key, household_id, region, timezone
FROM raw_households
