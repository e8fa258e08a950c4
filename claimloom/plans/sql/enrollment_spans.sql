-- Runs of fully observed years, cut at death.
WITH observed AS (
    SELECT DISTINCT bene_id, year FROM stage_beneficiaries
    WHERE [part_a_months, part_b_months, part_d_months, hmo_months] = [12, 12, 12, 0]
), runs AS (
    SELECT *, year - row_number() OVER (PARTITION BY bene_id ORDER BY year) AS run FROM observed
), spans AS (
    SELECT bene_id, make_date(min(year), 1, 1) AS start_dt,
           least(make_date(max(year), 12, 31), died_on) AS end_dt
    FROM runs JOIN listed_people USING (bene_id)
    GROUP BY bene_id, run, died_on
)
SELECT *, (end_dt - start_dt + 1)::INTEGER AS n_days FROM spans WHERE end_dt >= start_dt
