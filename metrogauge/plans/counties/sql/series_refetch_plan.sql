SELECT request_no, list(series_id ORDER BY series_id) AS series_ids,
       to_json({'seriesid': series_ids, 'startyear': '2017', 'endyear': '2023'})::VARCHAR AS body
FROM (
    SELECT series_id, (row_number() OVER (ORDER BY series_id) + 49) // 50 AS request_no
    FROM {{missing_series}}
)
GROUP BY request_no
