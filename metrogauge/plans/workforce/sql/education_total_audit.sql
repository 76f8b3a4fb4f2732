WITH audited AS (
    SELECT geography, year, sum(emp) FILTER (education = 0) AS published,
           CASE WHEN count(emp) FILTER (education IS NOT NULL) = 5
                THEN published - sum(emp) FILTER (education > 0) END AS gap
    FROM {{current_cells}}
    WHERE age IS NOT NULL
    GROUP BY geography, industry, year, quarter, age
)
SELECT geography, year, count(*) AS all_groups, count(gap) AS complete_groups,
       count(*) FILTER (gap < 0) AS groups_over_total, coalesce(sum(gap), 0)::BIGINT AS gap_emp,
       100 * sum(gap) / nullif(sum(published) FILTER (gap IS NOT NULL), 0) AS gap_pct
FROM audited
GROUP BY geography, year
