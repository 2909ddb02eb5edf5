"""dateledger: region calendar labelling and district-name reconciliation on Spark.

The package is a library of DataFrame operators.  ``functions`` holds Column
builders, ``sources`` and ``sinks`` read and write the date store and its side
files, ``operators`` holds the DataFrame -> DataFrame building blocks,
``plans`` composes them into jobs over a folder of tables, and ``streaming``
holds the incremental (Structured Streaming) jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
