-- Each ranked name's smallest rank per edition.
SELECT edition, metro_name, min(overall_rank) AS overall_rank
FROM {{edition_ranks}}
WHERE metro_name <> '' AND overall_rank IS NOT NULL
GROUP BY ALL
