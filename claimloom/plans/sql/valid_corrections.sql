-- Each valid correction once, with its place in its claim's history.
SELECT *, row_number() OVER history::INTEGER AS version, lead(received_ts) OVER history AS valid_to
FROM (SELECT DISTINCT * FROM claim_adjustments)
WHERE adj_action IN ('add', 'replace', 'void') AND clm_id != '' AND segment != ''
WINDOW history AS (PARTITION BY clm_id, segment ORDER BY received_ts, adj_id)
