WITH parts AS (
    SELECT right(geography, 5) AS cbsa_code, count(DISTINCT geography) AS parts
    FROM workforce_panel
    WHERE length(geography) = 7
    GROUP BY ALL
), panel_quarters AS (
    SELECT right(geography, 5) AS cbsa_code, year, quarter, sum(emp)::BIGINT AS panel_jobs,
           count(*) AS parts_present
    FROM {{current_cells}}
    WHERE length(geography) = 7 AND industry = '00' AND firmage_label = 'All Firm Ages'
      AND education_label = 'All Education Categories' AND emp >= 0
    GROUP BY ALL
), county_means AS (
    SELECT series_id, year, quarter(month_start)::INT AS quarter, avg(jobs) AS jobs
    FROM {{county_monthly_jobs}}
    GROUP BY ALL
    HAVING count(*) = 3
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cbsa_code) AS counties FROM {{metro_counties}}
), county_quarters AS (
    SELECT cbsa_code, year, quarter, sum(jobs) AS county_jobs,
           max(counties) - count(*) AS counties_missing
    FROM members
    JOIN county_means ON series_id = 'ENU' || stcou || '10010'
    GROUP BY ALL
), ratios AS (
    SELECT cbsa_code, year, quarter, panel_jobs, county_jobs,
           parts - parts_present AS parts_missing, counties_missing,
           if(parts_missing = 0 AND counties_missing = 0 AND panel_jobs > 0 AND county_jobs > 0,
              panel_jobs / county_jobs, NULL) AS ratio
    FROM panel_quarters
    JOIN county_quarters USING (cbsa_code, year, quarter)
    JOIN parts USING (cbsa_code)
)
SELECT *, ratio / median(ratio) OVER (PARTITION BY cbsa_code) AS relative_ratio
FROM ratios
