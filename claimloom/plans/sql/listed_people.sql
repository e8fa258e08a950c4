-- Everybody in a summary, with their earliest recorded death if there is one.
SELECT bene_id, min(death_dt) AS died_on
FROM stage_beneficiaries
WHERE bene_id IS NOT NULL
GROUP BY ALL
