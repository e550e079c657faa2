WITH {{feed}}
SELECT run_id, count(*) FILTER (WHERE period IS NULL OR facility IS NULL OR generator IS NULL)::BIGINT AS dropped
FROM recs GROUP BY run_id
