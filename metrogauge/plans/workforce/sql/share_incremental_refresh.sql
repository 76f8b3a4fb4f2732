-- Recomputes every touched area and year in full as of each run.
WITH releases AS (
    SELECT *, year(make_timestamp(epoch_us(released_at)))::INT AS released_in
    FROM {{labelled_panel}}
    WHERE age IS NOT NULL
), runs AS (
    SELECT DISTINCT released_in AS run_year, cbsa_code, year FROM releases
), standing AS (
    SELECT run_year, cbsa_code, year, age, emp
    FROM runs
    JOIN releases USING (cbsa_code, year)
    WHERE released_in <= run_year
    QUALIFY row_number() OVER (
        PARTITION BY run_year, geography, industry, year, quarter, firmage_label, education_label
        ORDER BY released_at DESC, row_id DESC) = 1
)
SELECT run_year, cbsa_code, year,
       coalesce(sum(emp) FILTER (age > 0), 0)::BIGINT AS young_emp,
       coalesce(sum(emp) FILTER (age = 0), 0)::BIGINT AS all_emp,
       100 * young_emp / nullif(all_emp, 0) AS yf_emp_share
FROM standing
GROUP BY run_year, cbsa_code, year
