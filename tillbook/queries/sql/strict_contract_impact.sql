WITH breaches AS (
    SELECT
        proc_date, moneda_origen,
        NOT isfinite(monto) AS is_non_finite,
        sale_id IN ('', 'None', 'S/N') AS is_unnumbered,
        sale_date IS NULL AS is_undated,
        sale_date > proc_date AS is_future,
        moneda_origen <> moneda_ciudad AS is_elsewhere
    FROM checked_history JOIN city_currencies USING (ciudad)
    WHERE is_valid
)
SELECT
    proc_date, moneda_origen, count(*) AS valid_rows,
    count(*) FILTER (is_non_finite) AS non_finite,
    count(*) FILTER (is_unnumbered) AS missing_id,
    count(*) FILTER (is_undated) AS bad_date,
    count(*) FILTER (is_future) AS future_date,
    count(*) FILTER (is_elsewhere) AS wrong_city,
    count(*) FILTER (is_non_finite OR is_unnumbered OR is_undated OR is_future OR is_elsewhere)
        AS any_rule
FROM breaches
GROUP BY ALL
