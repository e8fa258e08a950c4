-- Each person with their periods, distinct visits, diagnoses per visit and distinct fills.
WITH visits AS (
    SELECT bene_id, 'inpatient', clm_id, from_dt FROM stage_inpatient
    UNION SELECT bene_id, 'outpatient', clm_id, from_dt FROM stage_outpatient
    UNION SELECT desynpuf_id, 'carrier', nullif(clm_id, ''), as_date(clm_from_dt) FROM carrier_claims
), coded AS (
    SELECT * EXCLUDE (dx_position) FROM claim_diagnoses UNION SELECT * EXCLUDE (dx_position) FROM carrier_diagnoses
), exposures AS (
    SELECT DISTINCT * FROM stage_drug_events LEFT JOIN drug_products USING (ndc) WHERE fill_dt IS NOT NULL
), people AS (
    SELECT bene_id, min(birth_dt) AS birth_dt, min(death_dt) AS death_dt
    FROM stage_beneficiaries WHERE bene_id IS NOT NULL GROUP BY bene_id
)
SELECT bene_id, row_number() OVER (ORDER BY bene_id) AS person_id, birth_dt, death_dt,
       (SELECT count(*) FROM enrollment_spans x WHERE x.bene_id = p.bene_id) AS n_periods,
       (SELECT count(from_dt) FROM visits x WHERE x.bene_id = p.bene_id) AS n_visits,
       (SELECT count(dx_dt) FROM coded x WHERE x.bene_id = p.bene_id) AS n_conditions,
       (SELECT count(*) FROM exposures x WHERE x.bene_id = p.bene_id) AS n_exposures,
       (SELECT count(*) FROM exposures x WHERE x.bene_id = p.bene_id AND ingredient IS NULL) AS n_unmapped
FROM people p
