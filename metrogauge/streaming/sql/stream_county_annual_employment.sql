WITH newest AS (
    SELECT series_id, year, value
    FROM {{series_observations}}
    JOIN series_responses USING (response_id)
    WHERE series_id LIKE 'ENU%10010' AND month_start IS NOT NULL AND value_text IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, month_start
        ORDER BY fetched_at DESC, response_id DESC, series_no, item_no) = 1
)
SELECT series_id, year, count(*)::INT AS months,
       if(count(value) = count(*), sum(value) / 12, NULL) AS annual_avg
FROM newest
GROUP BY series_id, year
