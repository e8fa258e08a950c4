-- First fills of other ingredients in the 180 days before and after a first antidepressant.
WITH starts AS (SELECT bene_id, min(fill_dt) AS started FROM antidepressant_fills GROUP BY ALL),
others AS (
    SELECT ingredient, min(fill_dt) - started AS days_later
    FROM starts JOIN enrollment_spans USING (bene_id) JOIN usable_fills USING (bene_id)
    WHERE drug_class != 'antidepressant' AND started - start_dt >= 360 AND end_dt - started >= 180
    GROUP BY bene_id, ingredient, started
), counts AS (
    SELECT ingredient, count(*) FILTER (days_later < 0) AS n_before,
           count(*) FILTER (days_later > 0) AS n_after,
           exp(1.959964 * sqrt(2 / (2 * n_before + 1) + 2 / (2 * n_after + 1))) AS factor
    FROM others WHERE abs(days_later) BETWEEN 1 AND 180 GROUP BY ingredient
)
SELECT ingredient, n_before, n_after, (2 * n_after + 1) / (2 * n_before + 1) AS sequence_ratio,
       sequence_ratio / factor AS ci_low, sequence_ratio * factor AS ci_high
FROM counts
