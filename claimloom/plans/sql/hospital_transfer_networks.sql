-- Hospitals with everything that they can reach through transfers.
WITH RECURSIVE claims AS (
    SELECT * FROM provider_claims WHERE setting = 'inpatient' AND prvdr_num IS NOT NULL
), links AS (
    SELECT DISTINCT a.prvdr_num AS here, b.prvdr_num AS there
    FROM claims a JOIN claims b USING (bene_id)
    WHERE here != there AND (a.from_dt - b.thru_dt IN (0, 1) OR b.from_dt - a.thru_dt IN (0, 1))
), reach(prvdr_num, reached) AS (
    SELECT prvdr_num, prvdr_num FROM claims
    UNION SELECT prvdr_num, there FROM reach JOIN links ON here = reached
)
SELECT prvdr_num, (SELECT count(*) FROM links WHERE here = prvdr_num) AS n_partners,
       min(reached) AS network_id, count(*) AS network_size
FROM reach GROUP BY prvdr_num
