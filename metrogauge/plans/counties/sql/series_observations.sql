WITH items AS (
    SELECT response_id, series_no, generate_subscripts(items, 1)::INT AS item_no, series_id,
           unnest(items) AS item
    FROM {{answered_series}}
), texts AS (
    SELECT * EXCLUDE (item), item ->> 'year' AS year_text, item ->> 'periodName' AS period_name,
           item ->> 'value' AS value_text
    FROM items
)
SELECT response_id, series_no, item_no, series_id,
       if(regexp_full_match(year_text, '[0-9]{4}'), year_text, NULL)::INT AS year,
       period_name, year_text || '-' || period_name AS period_label,
       make_date(year, list_position(['January', 'February', 'March', 'April',
                                      'May', 'June', 'July', 'August',
                                      'September', 'October', 'November', 'December'],
                                     period_name), 1) AS month_start,
       value_text,
       if(regexp_full_match(value_text, ' *-?[0-9]+(\.[0-9]+)? *'), value_text, NULL)::DOUBLE
           AS value
FROM texts
