WITH parts AS (
    SELECT DISTINCT cbsa_code, state
    FROM {{labelled_panel}}
    WHERE state IS NOT NULL AND cbsa_code <> '99999'
)
SELECT cbsa_code, list(state ORDER BY state) AS states,
       list_sort(list_distinct(list(vintage))) AS vintages,
       (count(*) - count(vintage))::INT AS states_without_vintage,
       count(DISTINCT vintage) > 1 AS mixed
FROM parts
LEFT JOIN {{latest_complete_year}} USING (state)
GROUP BY cbsa_code
HAVING count(*) > 1
