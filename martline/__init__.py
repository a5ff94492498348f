"""Real-time e-commerce warehouse jobs on Spark.

The package turns two message streams -- page logs and a database change
feed -- plus three database snapshots into the tables and reports of a
shop's operations dashboard:

* ``sources``   -- readers for archived or live streams, snapshots and JDBC.
* ``functions`` -- column expressions shared by every job (time, text, keys).
* ``operators`` -- ``DataFrame -> DataFrame`` transformations: decoding,
  deduplication, dimensions, order joins, search and report aggregates.
* ``plans``     -- batch jobs and the registered reports built from operators.
* ``streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
