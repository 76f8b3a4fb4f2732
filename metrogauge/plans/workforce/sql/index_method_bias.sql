SELECT vintage, metro_size, count(carried_share) AS metros, avg(i.zscore - p.zscore) AS mean_shift,
       max(abs(i.zscore - p.zscore)) AS largest_shift
FROM {{young_firm_share_index}} i
JOIN {{share_carried_unrounded}} p USING (cbsa_code, vintage, metro_size)
GROUP BY vintage, metro_size
