SELECT * FROM outage_obs
