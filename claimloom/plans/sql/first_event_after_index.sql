-- The first admission of each member who has one.
SELECT bene_id, first_admit_dt FROM member_facts WHERE first_admit_dt IS NOT NULL
