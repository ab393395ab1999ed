-- The five Census levels and their GEOID prefix lengths, as a CTE to add to a WITH list.
, levels AS (
  SELECT * FROM (VALUES ('Blocks', 15), ('Block Groups', 12), ('Tracts', 11), ('Counties', 5), ('States', 2)) t(level, n)
)
