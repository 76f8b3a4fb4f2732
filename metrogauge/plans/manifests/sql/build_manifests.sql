WITH vintages AS (
    SELECT * FROM {{latest_complete_year}}
), spans AS (
    SELECT 'output_' || vintage || '.qwi' AS file_name,
           list(DISTINCT geography ORDER BY geography) AS geo_ids, [vintage] AS years
    FROM {{labelled_panel}}
    JOIN vintages USING (state)
    GROUP BY vintage
    UNION ALL
    SELECT 'USA_DATA.qwi', ['00'], generate_series(min(vintage), max(vintage))
    FROM vintages
    HAVING count(*) > 0
), listed AS (
    SELECT file_name, geo_ids,
           flatten([[y || '.1', y || '.2', y || '.3', y || '.4'] FOR y IN years]) AS quarters
    FROM spans
)
SELECT *, to_json({
    'selected_areas': {'geo_ids': geo_ids},
    'firm_attributes': {'naics_level': 'naics2', 'selected_naics': ['00'], 'ownership': 'op',
                        'fas': 'fa', 'firm_age': ['0', '1', '2', '3'], 'firm_size': ['0']},
    'worker_attributes': {'group': 'se', 'attr1': ['0'], 'attr2': ['E0', 'E1', 'E2', 'E3', 'E4']},
    'indicators': ['Emp'], 'quarters': quarters, 'export_labels': true, 'worker_xing': 'se'
})::VARCHAR AS body
FROM listed
