-- Claim rule violations per facility.
WITH judged AS (
    SELECT setting, prvdr_num, from_dt IS NULL AS undated, from_dt > thru_dt AS inverted,
           from_dt > died_on AS posthumous, p.bene_id IS NULL AS orphaned
    FROM provider_claims c LEFT JOIN listed_people p ON p.bene_id = c.bene_id
)
SELECT setting, prvdr_num, count(*) AS n_records, count(*) FILTER (undated) AS n_no_start,
       count(*) FILTER (inverted) AS n_end_before_start,
       count(*) FILTER (posthumous) AS n_after_death, count(*) FILTER (orphaned) AS n_orphan,
       count(*) FILTER (undated OR inverted OR posthumous OR orphaned) AS n_flagged,
       n_flagged / n_records AS flagged_share
FROM judged GROUP BY setting, prvdr_num
