-- Typed prescription fills.
SELECT nullif(desynpuf_id, '') AS bene_id, nullif(pde_id, '') AS pde_id,
       as_date(srvc_dt) AS fill_dt, nullif(prod_srvc_id, '') AS ndc,
       as_number(qty_dspnsd_num) AS quantity, as_count(days_suply_num) AS days_supply,
       as_number(tot_rx_cst_amt) AS total_cost
FROM drug_events
