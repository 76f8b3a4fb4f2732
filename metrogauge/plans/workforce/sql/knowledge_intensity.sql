SELECT cbsa_code, vintage, metro_size, 100 * avg(ratio) AS yf_k_int
FROM {{metro_quarter_graduates}}
GROUP BY ALL
