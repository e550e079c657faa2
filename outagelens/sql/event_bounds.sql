WITH {{norm}}, {{model}}
SELECT PlantKey, run_id::BIGINT AS run_id, first_day::TIMESTAMP AS OutageStartTimestamp,
       (last_day + 1)::TIMESTAMP AS OutageEndTimestamp
FROM runs
