-- The days on which a person had a depression diagnosis.
SELECT bene_id, dx_dt FROM depression_diagnoses GROUP BY ALL
