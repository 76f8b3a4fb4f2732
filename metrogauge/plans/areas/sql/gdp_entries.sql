-- Every entry of the usable GDP responses, as text.
WITH responses AS (
    SELECT response_id,
           json_extract(if(json_valid(body), body, NULL), '$.BEAAPI.Results.Data[*]') AS entries
    FROM regional_responses
    WHERE http_status = 200
), listed AS (
    SELECT response_id, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS position
    FROM responses
)
SELECT response_id, position, entry ->> 'GeoFips' AS geo_fips, entry ->> 'GeoName' AS geo_name,
       entry ->> 'TimePeriod' AS period, entry ->> 'DataValue' AS value_text
FROM listed
