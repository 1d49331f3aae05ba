"""Named queries over a data folder, each a function of ``(spark, data_dir, settings)``.

Queries never modify the data folder. A query that runs a job uses a working copy or a new output
folder under ``spark.checkpoint.dir``, and returns the job's output.
"""
