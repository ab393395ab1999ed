-- All five levels stacked.
SELECT * FROM level_counts
