-- Typed claims with their facility.
SELECT setting, nullif(prvdr_num, '') AS prvdr_num, nullif(desynpuf_id, '') AS bene_id,
       as_date(clm_from_dt) AS from_dt, as_date(clm_thru_dt) AS thru_dt
FROM facility_claims
