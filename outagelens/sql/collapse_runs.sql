WITH {{norm}}, {{model}}
SELECT PlantKey, run_id::BIGINT AS run_id, first_day, last_day, (last_day - first_day + 1)::BIGINT AS days FROM runs
