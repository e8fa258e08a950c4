-- Diagnoses on only one side of each drug start, with sign tests and false discovery rates.
WITH starts AS (
    SELECT bene_id, ingredient, first_dt, count(*) OVER (PARTITION BY ingredient) AS n_starts
    FROM (SELECT bene_id, ingredient, min(fill_dt) AS first_dt FROM usable_fills GROUP BY ALL)
    JOIN enrollment_spans USING (bene_id)
    WHERE start_dt <= first_dt - 180 AND end_dt >= first_dt + 180
), sides AS (
    SELECT bene_id, ingredient, left(icd9, 3) AS category, n_starts,
           bool_or(dx_dt < first_dt) AS early, bool_or(dx_dt > first_dt) AS late
    FROM starts JOIN dated_diagnoses USING (bene_id) WHERE abs(dx_dt - first_dt) <= 180 GROUP BY ALL
), cases AS (
    SELECT ingredient, category, n_starts, count(*) FILTER (early) AS n_before,
           count(*) FILTER (late) AS n_after, count(*) AS n
    FROM sides WHERE early != late GROUP BY ALL
), tests AS (
    SELECT *, greatest(1e-30, list_sum([exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) - n * ln(2))
                                        FOR k IN generate_series(n_after, n)])) AS p_value
    FROM cases
), rated AS (
    SELECT *, p_value / cume_dist() OVER (PARTITION BY n >= 10 ORDER BY p_value) AS rate FROM tests
)
SELECT * EXCLUDE (n, rate),
       if(n >= 10, min(rate) OVER (PARTITION BY n >= 10 ORDER BY p_value DESC), NULL) AS q_value
FROM rated
