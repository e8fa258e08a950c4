-- Frequent sets, grown one category at a time, each carrying the people who have it.
WITH RECURSIVE holders AS (
    SELECT left(icd9, 3) AS category, list(DISTINCT bene_id) AS people FROM dated_diagnoses GROUP BY ALL
), population AS (SELECT count(DISTINCT bene_id) AS n FROM dated_diagnoses),
common AS (
    SELECT *, greatest(10, ((SELECT n FROM population) + 49) // 50) AS needed
    FROM holders WHERE len(people) >= needed
), grown(members, people) AS (
    SELECT [category], people FROM common
    UNION ALL
    SELECT list_append(members, category), list_intersect(g.people, c.people) AS shared
    FROM grown g JOIN common c ON category > members[-1]
    WHERE len(shared) >= needed
)
SELECT array_to_string(members, '|') AS categories, len(members)::INTEGER AS set_size,
       len(people) AS n_people, len(people) / (SELECT n FROM population) AS support
FROM grown
