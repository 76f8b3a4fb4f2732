-- Each run is computed afresh: what it sees takes the place of the inputs.
WITH all_releases AS MATERIALIZED (
    SELECT * FROM workforce_panel
), all_files AS MATERIALIZED (
    SELECT * FROM landed_files
), first_run AS (
    WITH workforce_panel AS (FROM all_releases WHERE epoch(released_at) < epoch(DATE '2024-01-01')),
         landed_files AS (FROM all_files WHERE epoch(landed_at) < epoch(DATE '2024-01-01'))
    SELECT 1 AS run_no, * FROM {{delivery_to_indicators}}
), second_run AS (
    WITH workforce_panel AS (FROM all_releases WHERE epoch(released_at) < epoch(DATE '2024-10-08')),
         landed_files AS (FROM all_files WHERE epoch(landed_at) < epoch(DATE '2024-10-08'))
    SELECT 2 AS run_no, * FROM {{delivery_to_indicators}}
), runs AS MATERIALIZED (
    FROM first_run UNION ALL FROM second_run UNION ALL SELECT 3, * FROM {{delivery_to_indicators}}
), previous AS (
    SELECT * REPLACE (run_no + 1 AS run_no) FROM runs WHERE run_no < 3
)
SELECT run_no, cbsa_code, vintage, r.metro_size, r.yf_emp_share, r.share_z, r.yf_k_int,
       r.intensity_z,
       CASE WHEN p.metro_size IS NULL THEN 'added'
            WHEN r.metro_size IS NULL THEN 'removed'
            WHEN r.metro_size <> p.metro_size
              OR abs(r.yf_emp_share - p.yf_emp_share) > 0.000001
              OR abs(r.yf_k_int - p.yf_k_int) > 0.000001
              OR (r.yf_emp_share IS NULL) <> (p.yf_emp_share IS NULL)
              OR (r.yf_k_int IS NULL) <> (p.yf_k_int IS NULL) THEN 'revised'
            ELSE 'unchanged' END AS action
FROM runs r
FULL JOIN previous p USING (run_no, cbsa_code, vintage)
