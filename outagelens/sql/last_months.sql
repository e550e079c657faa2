WITH {{norm}}, {{model}},
m AS (SELECT d.Year, d.Month, count(*)::BIGINT AS OutageEvents FROM fact f JOIN dates d USING (DateKey) GROUP BY ALL),
t AS (SELECT * FROM m ORDER BY Year DESC, Month DESC LIMIT 24)
SELECT row_number() OVER (ORDER BY Year, Month)::BIGINT AS position, Year, Month, OutageEvents FROM t
