WITH {{norm}}
SELECT period AS Date, year(period)::BIGINT AS Year, month(period)::BIGINT AS Month,
       dayname(period) AS DayOfWeek, dayofweek(period) IN (0, 6) AS IsWeekend
FROM norm
