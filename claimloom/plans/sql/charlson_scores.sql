-- The members' scores.
SELECT bene_id, sum(weight)::BIGINT AS charlson_index, count(condition) AS n_conditions
FROM apply_hierarchy GROUP BY ALL
