WITH {{norm}}
SELECT max(period) AS max_period FROM norm
