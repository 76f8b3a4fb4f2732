-- The first stored value of every series and period.
SELECT *
FROM {{series_observations}}
WHERE year IS NOT NULL AND period_name IS NOT NULL AND value_text IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, year, period_name ORDER BY response_id, series_no, item_no) = 1
