WITH states AS (SELECT * FROM (VALUES {{states}}) t(code, state_name, state_abbr))
SELECT b.GEOID, b.level, b.StateName, s.state_name, s.state_abbr
FROM area_baselines b LEFT JOIN states s ON s.code = substr(b.GEOID, 1, 2)
