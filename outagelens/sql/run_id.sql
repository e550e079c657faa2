WITH {{norm}}, {{model}}
SELECT PlantKey, period, run_id::BIGINT AS run_id FROM tagged
