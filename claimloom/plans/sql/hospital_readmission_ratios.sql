-- Observed and expected readmissions per discharging hospital, with Byar's limits.
WITH stays AS (
    SELECT (SELECT min(prvdr_num) FROM provider_claims c
            WHERE setting = 'inpatient' AND c.bene_id = s.bene_id
              AND c.from_dt IS NOT NULL AND greatest(c.from_dt, c.thru_dt) = end_dt) AS prvdr_num,
           (status = 'readmitted')::INTEGER AS readmitted, least((charlson_index + 1) // 2, 2) AS band
    FROM stay_readmissions s
    JOIN charlson_at_admission a ON a.bene_id = s.bene_id AND a.from_dt = start_dt
    WHERE status != 'died_by_discharge' AND end_dt <= DATE '2010-12-01'
), rated AS (
    SELECT *, avg(readmitted) OVER (PARTITION BY band) AS rate FROM stays WHERE prvdr_num IS NOT NULL
), totals AS (
    SELECT prvdr_num, count(*) AS n_stays, sum(readmitted)::BIGINT AS n, sum(rate) AS expected
    FROM rated GROUP BY ALL
)
SELECT prvdr_num, n_stays, n AS n_readmitted, expected, n / nullif(expected, 0) AS ratio,
       if(n = 0, 0, n * (1 - 1 / 9 / n - 1.959964 / 3 / sqrt(n)) ** 3) / nullif(expected, 0) AS ci_low,
       (n + 1) * (1 - 1 / 9 / (n + 1) + 1.959964 / 3 / sqrt(n + 1)) ** 3 / nullif(expected, 0) AS ci_high
FROM totals
