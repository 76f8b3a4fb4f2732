-- Every series named by a successful response, with its entries still as JSON.
WITH documents AS (
    SELECT response_id, if(json_valid(body), body, NULL) AS document FROM series_responses
), succeeded AS (
    SELECT response_id, json_extract(document, '$.Results.series[*]') AS series
    FROM documents
    WHERE json_extract_string(document, '$.status') = 'REQUEST_SUCCEEDED'
), listed AS (
    SELECT response_id, generate_subscripts(series, 1)::INT AS series_no, unnest(series) AS entry
    FROM succeeded
)
SELECT response_id, series_no, entry ->> 'seriesID' AS series_id,
       json_extract(entry, '$.data[*]') AS items
FROM listed
