WITH counties AS (
    SELECT DISTINCT printf('%05d', fips::BIGINT) AS county
    FROM county_list
    WHERE regexp_full_match(fips, '[0-9]+')
)
SELECT 'ENU' || county || '10010' AS series_id, 'employment' AS measure, county FROM counties
UNION ALL
SELECT 'ENU' || county || '50010', 'wages', county FROM counties
