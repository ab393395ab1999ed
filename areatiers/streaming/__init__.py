"""Structured Streaming jobs over landed files.

Product files land one by one in a landing folder (one folder per file, in arrival
order); customer rows land as files in any order.  Every job reads the landing folder
with Spark's file stream source, keeps its progress in a checkpoint folder, and
writes results so that a restart neither skips nor repeats a file: either through
Spark's exactly-once file sink, or through ``foreachBatch`` writing one complete
table version per micro-batch id, which a replayed batch rewrites identically.
"""
