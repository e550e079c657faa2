WITH {{norm}}, {{model}}
SELECT * FROM fact
