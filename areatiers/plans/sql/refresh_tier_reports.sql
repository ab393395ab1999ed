-- The current version's reports, and whether any count differs from the previous version's.
WITH present AS (
  {{current}}
), past AS (
  WITH customer_locations AS (SELECT * FROM main.customer_locations_previous),
       products AS (SELECT * FROM main.products_previous)
  SELECT DISTINCT level, GEOID, {{counts}} FROM ({{previous}})
)
SELECT n.*, ({{n_counts}}) IS DISTINCT FROM ({{p_counts}}) AS changed
FROM present n JOIN past p ON p.level = n.level AND p.GEOID = n.GEOID
