WITH {{norm}},
b AS (SELECT batch, max(period) AS newest FROM norm GROUP BY batch),
bounds AS (SELECT batch, max(newest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM b)
SELECT n.batch, count(n.period)::BIGINT AS rows,
       count(*) FILTER (WHERE n.period <= bounds.newest_before)::BIGINT AS late,
       bounds.newest_before
FROM norm n JOIN bounds USING (batch)
GROUP BY n.batch, bounds.newest_before
