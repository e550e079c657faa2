WITH {{norm}}
SELECT * FROM norm
