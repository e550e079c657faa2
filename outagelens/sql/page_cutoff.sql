WITH {{feed}}
SELECT run_id, page_offset, records, reason FROM kept_pages
