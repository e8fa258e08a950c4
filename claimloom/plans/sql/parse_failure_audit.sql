-- Missing, malformed and parsed values of each typed column.
WITH layouts(table_name, names) AS (
    VALUES ('stg_bene', ['birth_dt', 'death_dt', 'part_a_months', 'part_b_months', 'hmo_months',
                         'part_d_months']),
           ('stg_inpatient', ['from_dt', 'thru_dt', 'admit_dt', 'discharge_dt', 'payment']),
           ('stg_outpatient', ['from_dt', 'thru_dt', 'payment']),
           ('stg_pde', ['fill_dt', 'quantity', 'days_supply', 'total_cost'])
), delivered(table_name, texts) AS (
    SELECT 'stg_bene', [bene_birth_dt, bene_death_dt, bene_hi_cvrage_tot_mons,
                        bene_smi_cvrage_tot_mons, bene_hmo_cvrage_tot_mons, plan_cvrg_mos_num]
    FROM raw_summaries
    UNION ALL
    SELECT 'stg_inpatient', [clm_from_dt, clm_thru_dt, clm_admsn_dt, nch_bene_dschrg_dt, clm_pmt_amt]
    FROM inpatient_claims
    UNION ALL SELECT 'stg_outpatient', [clm_from_dt, clm_thru_dt, clm_pmt_amt] FROM outpatient_claims
    UNION ALL SELECT 'stg_pde', [srvc_dt, qty_dspnsd_num, days_suply_num, tot_rx_cst_amt]
    FROM drug_events
), cells AS (
    SELECT table_name, unnest(names) AS column_name, unnest(texts) AS cell, texts IS NULL AS no_rows
    FROM layouts LEFT JOIN delivered USING (table_name)
), states AS (
    SELECT table_name, column_name, cell, count(*) AS n,
           CASE WHEN no_rows THEN 'none'
                WHEN coalesce(cell, '') = '' THEN 'missing'
                WHEN CASE WHEN suffix(column_name, '_dt') THEN as_date(cell) IS NULL
                          WHEN column_name SIMILAR TO '.*(months|supply)' THEN as_count(cell) IS NULL
                          ELSE as_number(cell) IS NULL END THEN 'malformed'
                ELSE 'parsed' END AS state
    FROM cells GROUP BY ALL
)
SELECT table_name, column_name, sum(if(state = 'missing', n, 0))::BIGINT AS n_missing,
       sum(if(state = 'malformed', n, 0))::BIGINT AS n_malformed,
       sum(if(state = 'parsed', n, 0))::BIGINT AS n_parsed,
       first(cell ORDER BY n DESC, cell) FILTER (state = 'malformed') AS top_malformed
FROM states GROUP BY ALL
