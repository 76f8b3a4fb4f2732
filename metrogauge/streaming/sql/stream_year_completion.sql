WITH firsts AS (
    SELECT state, year, make_timestamp(epoch_us(min(released_at))) AS released_at
    FROM {{labelled_panel}}
    WHERE state IS NOT NULL AND quarter BETWEEN 1 AND 4
    GROUP BY state, year, quarter
)
SELECT state, year, count(*)::INT AS quarters,
       if(quarters = 4, max(released_at), NULL) AS completed_at,
       year IS NOT DISTINCT FROM vintage AS is_vintage
FROM firsts
LEFT JOIN {{latest_complete_year}} USING (state)
GROUP BY state, year, vintage
