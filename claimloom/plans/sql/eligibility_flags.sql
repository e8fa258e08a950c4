-- The criteria that each 2009 summary row meets.
SELECT bene_id, index_dt, old_enough, enrolled, fee_for_service, diagnosed, newly_diagnosed, alive,
       first_failed_step
FROM judged_summary_rows
