WITH quarters AS (
    SELECT geography, year,
           sum(emp) FILTER (age = 0) AS all_jobs,
           sum(emp) FILTER (age > 0 AND education = 0) AS young_jobs,
           sum(emp) FILTER (education = 4) AS graduates
    FROM {{current_cells}}
    WHERE industry = '00' AND state IS NOT NULL AND emp >= 0
      AND (age = 0 AND education = 0 OR age > 0 AND education IN (0, 4))
    GROUP BY geography, year, quarter
    HAVING count(*) = 7
)
SELECT geography, year, count(*)::INT AS quarters, avg(all_jobs) AS avg_emp,
       100 * sum(young_jobs) / nullif(sum(all_jobs), 0) AS young_share,
       100 * sum(graduates) / nullif(sum(young_jobs), 0) AS degree_share
FROM quarters
GROUP BY geography, year
