WITH {{norm}}, {{model}}
SELECT PlantKey, run_id::BIGINT AS run_id,
       facility || '-' || generator || '-'
         || (year(first_day) * 10000 + month(first_day) * 100 + day(first_day))::BIGINT::VARCHAR AS EIA_OutageID
FROM runs
