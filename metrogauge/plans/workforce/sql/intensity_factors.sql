-- One row: the national graduate-share trend as a list of growth factors in year order.
SELECT coalesce(list({'year': year, 'factor': 1 + coalesce(trend, 0)} ORDER BY year), [])
    AS intensity_steps
FROM {{national_intensity_trend}}
