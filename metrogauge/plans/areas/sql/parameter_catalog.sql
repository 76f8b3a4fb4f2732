WITH responses AS (
    SELECT response_id, target_parameter,
           json_extract(if(json_valid(body), body, NULL), '$.BEAAPI.Results.ParamValue[*]')
               AS entries
    FROM regional_responses
    WHERE http_status = 200
), listed AS (
    SELECT response_id, generate_subscripts(entries, 1)::INT AS position, target_parameter,
           unnest(entries) AS entry
    FROM responses
)
SELECT * EXCLUDE (entry), entry ->> 'Key' AS param_key,
       if(target_parameter = 'Year', NULL, entry ->> 'Desc') AS description
FROM listed
