SELECT * FROM area_counts
