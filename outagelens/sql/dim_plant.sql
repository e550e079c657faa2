WITH {{norm}}, {{model}}
SELECT * FROM plants
