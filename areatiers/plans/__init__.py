"""Jobs: operators assembled into runnable reports over a folder of landed tables.

Every job function takes ``(spark, tables_dir)`` plus keyword parameters with
defaults, and returns a DataFrame.  Jobs that write output put it in a fresh folder
under the session's checkpoint directory (``spark.checkpoint.dir``).
"""
