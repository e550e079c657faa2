WITH {{norm}}, {{model}}
SELECT PlantKey, run_id::BIGINT AS run_id, ((last_day - first_day + 1) * 24)::DOUBLE AS OutageDurationHours
FROM runs
