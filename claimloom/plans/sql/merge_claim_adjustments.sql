-- The corrected claims, typed.
SELECT nullif(desynpuf_id, '') AS bene_id, nullif(clm_id, '') AS clm_id,
       nullif(segment, '') AS segment,
       as_date(clm_from_dt) AS from_dt, as_date(clm_thru_dt) AS thru_dt,
       as_number(clm_pmt_amt) AS payment, adj_id
FROM corrected_claims
