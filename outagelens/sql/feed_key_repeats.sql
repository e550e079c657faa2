WITH {{feed}}
SELECT run_id, period, facility, generator, count(*)::BIGINT AS copies,
       count(DISTINCT page_offset)::BIGINT AS pages,
       arg_min(seq, (page_offset, -seq))::BIGINT AS winner_seq
FROM incoming_ok WHERE facility IS NOT NULL AND generator IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
