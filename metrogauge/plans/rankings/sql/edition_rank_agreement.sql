WITH pairs (edition_a, edition_b) AS (
    VALUES (2019, 2020), (2019, 2021), (2020, 2021)
), ranked AS (
    SELECT edition_a, edition_b, max(overall_rank) FILTER (edition = edition_a) AS a,
           max(overall_rank) FILTER (edition = edition_b) AS b, a + b IS NOT NULL AS in_both
    FROM pairs
    LEFT JOIN {{best_ranks}} ON edition IN (edition_a, edition_b)
    GROUP BY edition_a, edition_b, metro_name
), placed AS (
    SELECT *,
           (rank() OVER (list ORDER BY a) + count(*) OVER (list ORDER BY a)) / 2 AS place_a,
           (rank() OVER (list ORDER BY b) + count(*) OVER (list ORDER BY b)) / 2 AS place_b
    FROM ranked
    WINDOW list AS (PARTITION BY edition_a, edition_b, in_both)
)
SELECT edition_a, edition_b, count(a + b) AS shared, count(a) - shared AS only_a,
       count(b) - shared AS only_b, avg(abs(a - b)) AS mean_abs_move,
       nullif(corr(place_a, place_b) FILTER (in_both), 'NaN'::DOUBLE) AS spearman
FROM placed
GROUP BY edition_a, edition_b
