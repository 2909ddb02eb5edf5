"""Jobs over a data set folder.

Every job is a function ``job(spark, folder) -> DataFrame`` that reads the named
tables of ``folder`` (``<folder>/<table>.parquet``) and returns its result
lazily; nothing is collected.  Optional keyword parameters carry the
thresholds and ranges of the job.
"""
