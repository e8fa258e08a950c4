-- The days on which a person had a Charlson condition or depression.
SELECT bene_id, condition, dx_dt, year FROM charlson_diagnoses
UNION SELECT bene_id, 'depression', dx_dt, year(dx_dt)::INTEGER FROM depression_days
