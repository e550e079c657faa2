WITH {{feed}}
SELECT run_id, page_offset, page_length, status, attempts, body FROM landed
