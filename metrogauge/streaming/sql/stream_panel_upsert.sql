SELECT geography, industry, year, quarter, firmage_label, education_label, emp,
       make_timestamp(epoch_us(released_at)) AS released_at, row_id,
       count(*) OVER cell AS deliveries
FROM workforce_panel
WINDOW cell AS (PARTITION BY geography, industry, year, quarter, firmage_label, education_label)
QUALIFY row_number() OVER (cell ORDER BY released_at DESC, row_id DESC) = 1
