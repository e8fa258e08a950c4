-- Rows, people and amounts by source and by whether they can be used.
WITH sorted(source, bene_id, amount, disposition) AS (
    SELECT source, bene_id, amount, if(day IS NULL, 'no_date', 'usable')
    FROM all_services WHERE source != 'pde'
    UNION ALL
    SELECT 'pde', bene_id, total_cost,
           if(fill_dt IS NULL, 'no_date', if(days_supply BETWEEN 1 AND 365, 'usable', 'bad_supply'))
    FROM stage_drug_events
)
SELECT source, disposition, count(*) AS n_rows, count(DISTINCT bene_id) AS n_people,
       coalesce(sum(amount), 0) AS amount
FROM sorted GROUP BY ALL
