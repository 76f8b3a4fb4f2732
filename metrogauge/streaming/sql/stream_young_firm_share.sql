SELECT * FROM {{metro_age_sums}}
