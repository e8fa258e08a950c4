-- One row per physician claim and filled diagnosis column.
SELECT nullif(desynpuf_id, '') AS bene_id, nullif(clm_id, '') AS clm_id, 'carrier' AS setting,
       as_date(clm_from_dt) AS dx_dt, split_part(slot, '_', 4)::INTEGER AS dx_position, icd9
FROM carrier_claims UNPIVOT (icd9 FOR slot IN (COLUMNS('^icd9_dgns_cd_\d+$')))
WHERE length(icd9) > 0
