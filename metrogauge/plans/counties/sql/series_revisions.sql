WITH periods AS (
    SELECT series_id, year, period_name,
           first(value ORDER BY fetched_at, response_id, series_no, item_no) AS initial_value,
           last(value ORDER BY fetched_at, response_id, series_no, item_no) AS latest_value,
           count(DISTINCT value)::INT AS distinct_values,
           make_timestamp(epoch_us(max(fetched_at))) AS revised_at
    FROM {{series_observations}}
    JOIN series_responses USING (response_id)
    WHERE series_id IS NOT NULL AND year IS NOT NULL AND period_name IS NOT NULL
      AND value IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * (latest_value - initial_value) / nullif(initial_value, 0) AS revision_pct
FROM periods
WHERE initial_value <> latest_value
