-- Each entry with each 2009 summary row of its person.
SELECT bene_id, index_dt, e.sex, e.race_cd, age_at_index, charlson_index,
       cc_depression AS cms_depression_flag_2009, hospitalized_1y, died_1y,
       days_followed::BIGINT AS days_followed
FROM entry_outcomes e JOIN member_facts USING (bene_id) JOIN stage_beneficiaries USING (bene_id)
WHERE year = 2009
