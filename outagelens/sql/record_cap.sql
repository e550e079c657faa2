WITH {{feed}}
SELECT run_id, seq, rank::BIGINT AS rank FROM capped
