WITH {{norm}}, {{model}}
SELECT 'dim_plant' AS "table", count(*)::BIGINT AS rows FROM plants
UNION ALL SELECT 'dim_date', count(*)::BIGINT FROM dates
UNION ALL SELECT 'fact_outage', count(*)::BIGINT FROM fact
