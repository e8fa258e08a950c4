-- The version history of corrected claims; times are in UTC.
SELECT adj_id, clm_id, segment, version, adj_action,
       make_timestamp(epoch_us(received_ts)) AS valid_from,
       make_timestamp(epoch_us(valid_to)) AS valid_to,
       nullif(desynpuf_id, '') AS bene_id, as_date(clm_from_dt) AS from_dt,
       as_number(clm_pmt_amt) AS payment
FROM valid_corrections
