-- Typed person-years.
SELECT nullif(desynpuf_id, '') AS bene_id, file_year AS year,
       as_date(bene_birth_dt) AS birth_dt, as_date(bene_death_dt) AS death_dt,
       MAP {'1': 'M', '2': 'F'}[bene_sex_ident_cd] AS sex,
       nullif(bene_race_cd, '') AS race_cd, nullif(sp_state_code, '') AS state_cd,
       as_count(bene_hi_cvrage_tot_mons) AS part_a_months,
       as_count(bene_smi_cvrage_tot_mons) AS part_b_months,
       as_count(bene_hmo_cvrage_tot_mons) AS hmo_months,
       as_count(plan_cvrg_mos_num) AS part_d_months,
       nullif(sp_depressn, '') = '1' AS cc_depression, nullif(sp_diabetes, '') = '1' AS cc_diabetes,
       nullif(sp_chf, '') = '1' AS cc_chf, nullif(sp_copd, '') = '1' AS cc_copd,
       nullif(sp_alzhdmta, '') = '1' AS cc_alzheimers
FROM raw_summaries
