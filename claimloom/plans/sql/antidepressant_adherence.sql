-- Days covered in the first year; with carry-over, by queueing the fills one after another.
WITH RECURSIVE fills AS (
    SELECT bene_id, start_dt, least(365, died_on - start_dt + 1)::INTEGER AS n_days,
           fill_dt - start_dt AS day, days_supply,
           row_number() OVER (PARTITION BY bene_id ORDER BY fill_dt) AS turn
    FROM antidepressant_new_users
    JOIN listed_people USING (bene_id) JOIN antidepressant_fills USING (bene_id)
    WHERE day >= 0 AND day < n_days
), queued(bene_id, turn, begins, runs_out) AS (
    SELECT bene_id, turn, day, day + days_supply FROM fills WHERE turn = 1
    UNION ALL
    SELECT f.bene_id, f.turn, greatest(day, runs_out), greatest(day, runs_out) + days_supply
    FROM queued q JOIN fills f ON f.bene_id = q.bene_id AND f.turn = q.turn + 1
)
SELECT bene_id, start_dt, n_days, count(*) AS n_fills,
       list_unique(flatten(list(range(day, least(day + days_supply, n_days)))))::INTEGER
           AS days_covered,
       list_unique(flatten(list(range(begins, least(runs_out, n_days)))))::INTEGER AS days_with_carry,
       days_with_carry / n_days AS pdc
FROM fills JOIN queued USING (bene_id, turn)
GROUP BY bene_id, start_dt, n_days
