-- The annual figures with a column per year: 0 for an absent year, null for a voided one.
SELECT series_id, measure,
       if(map_contains(years, 2017), years[2017], 0) AS annual_2017,
       if(map_contains(years, 2018), years[2018], 0) AS annual_2018,
       if(map_contains(years, 2019), years[2019], 0) AS annual_2019,
       if(map_contains(years, 2020), years[2020], 0) AS annual_2020,
       if(map_contains(years, 2021), years[2021], 0) AS annual_2021,
       if(map_contains(years, 2022), years[2022], 0) AS annual_2022,
       if(map_contains(years, 2023), years[2023], 0) AS annual_2023
FROM (
    SELECT series_id, measure, map_from_entries(list((year, annual))) AS years
    FROM {{county_annual_figures}}
    GROUP BY ALL
)
