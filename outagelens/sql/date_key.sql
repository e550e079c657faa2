WITH {{norm}}
SELECT period AS Date, (year(period) * 10000 + month(period) * 100 + day(period))::BIGINT AS DateKey
FROM norm
