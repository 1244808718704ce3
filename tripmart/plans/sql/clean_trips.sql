SELECT * EXCLUDE (pulocationid, dolocationid, reason) FROM clean
