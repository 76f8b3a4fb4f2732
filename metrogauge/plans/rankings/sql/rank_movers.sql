WITH best AS (
    SELECT * FROM {{best_ranks}}
), moves AS (
    SELECT b.edition, b.metro_name, a.overall_rank AS previous_rank, b.overall_rank,
           a.overall_rank - b.overall_rank AS gain
    FROM best a
    JOIN best b ON a.metro_name = b.metro_name AND a.edition + 1 = b.edition
)
SELECT edition, if(gain > 0, 'up', 'down') AS direction,
       (row_number() OVER (PARTITION BY edition, gain > 0 ORDER BY abs(gain) DESC, metro_name))::INT
           AS position,
       * EXCLUDE (edition)
FROM moves
WHERE gain <> 0
QUALIFY position <= 25
