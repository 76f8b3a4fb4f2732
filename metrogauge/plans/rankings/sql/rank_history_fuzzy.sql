-- By brute force: every name of the first edition is scored against every later entry.
WITH entries AS (
    SELECT * FROM {{edition_ranks}}
), pairs AS (
    SELECT a.metro_name AS name_a, b.metro_name AS name_b, b.edition, b.grid_id, b.row_no
    FROM (SELECT DISTINCT metro_name FROM entries WHERE edition = 2019) a
    JOIN entries b ON b.edition > 2019
), best AS (
    SELECT name_a, edition, name_b AS metro_name, score
    FROM {{weighted_scores}}
    WHERE score >= 90
    QUALIFY row_number() OVER (
        PARTITION BY name_a, edition ORDER BY score DESC, grid_id, row_no) = 1
), linked AS (
    SELECT * FROM best JOIN entries USING (edition, metro_name)
)
SELECT a.grid_id, a.row_no, a.metro_name, a.overall_rank AS rank_2019,
       b.metro_name AS matched_2020, b.score AS score_2020, b.overall_rank AS rank_2020,
       c.metro_name AS matched_2021, c.score AS score_2021, c.overall_rank AS rank_2021
FROM entries a
LEFT JOIN linked b ON b.name_a = a.metro_name AND b.edition = 2020
LEFT JOIN linked c ON c.name_a = a.metro_name AND c.edition = 2021
WHERE a.edition = 2019
