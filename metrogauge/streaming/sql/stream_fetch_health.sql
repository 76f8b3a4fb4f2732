WITH responses AS (
    SELECT 'series' AS source, fetched_at, NULL AS http_status, body FROM series_responses
    UNION ALL
    SELECT 'regional', fetched_at, http_status, body FROM regional_responses
), documents AS (
    SELECT *,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
    FROM responses
), judged AS (
    SELECT source, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
           document IS NOT NULL AS readable,
           if(source = 'series',
              json_extract_string(document, '$.status') = 'REQUEST_SUCCEEDED',
              http_status = 200 AND 'ARRAY' IN (json_type(document, '$.BEAAPI.Results.Data'),
                                                json_type(document, '$.BEAAPI.Results.ParamValue'))
           ) IS TRUE AS good
    FROM documents
)
SELECT source, hour_start, count(*) FILTER (good) AS succeeded,
       count(*) FILTER (readable AND NOT good) AS failed,
       count(*) FILTER (NOT readable) AS unreadable
FROM judged
GROUP BY ALL
