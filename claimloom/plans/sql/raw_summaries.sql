-- The yearly summaries in one table, aligned by column name.
SELECT 2008 AS file_year, * FROM bene_summary_2008
UNION ALL BY NAME SELECT 2009 AS file_year, * FROM bene_summary_2009
UNION ALL BY NAME SELECT 2010 AS file_year, * FROM bene_summary_2010
