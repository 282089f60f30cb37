"""Zone analytics for vehicle GPS pings on Apache Spark.

The package answers questions such as "who was the most active driver in each
geographic zone?" over fleets of GPS pings.  Every operator is a function from
DataFrames to DataFrames, so jobs are chains of ``DataFrame.transform`` calls
that Catalyst plans as a whole.

Sub-packages:

* ``sources``   -- readers and writers: ping tables, CSV exports, zone documents,
                   the append-only session CSV sink.
* ``functions`` -- column expressions: exact planar geometry, UTC time text and
                   buckets, great-circle distance.
* ``operators`` -- table operators: spatial zone join, anchored sessions,
                   per-key sequences, ranking, de-duplication, graphs, sketches.
* ``plans``     -- end-to-end jobs and reports built from the operators.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
