SELECT * FROM screened WHERE reason IS NOT NULL
