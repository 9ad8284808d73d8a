"""Jobs of ``(spark, folder)``: read the raw tables in ``folder``, run one report or job.

``folder`` holds the tables as ``<name>.parquet``.  Jobs that write output put it
below the shared work folder of the session (``spark.checkpoint.dir``).
"""
