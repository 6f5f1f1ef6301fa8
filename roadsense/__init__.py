"""roadsense: road-traffic telemetry analytics on Apache Spark.

Vehicles on numbered expressways send position reports about every 30 s.
This package turns those reports into three kinds of alert -- speeding at a
point, excessive average speed across a road section, and a vehicle stopped at
one position -- plus the ingest, validation, profiling and streaming jobs
around them.  Every operator is a DataFrame-to-DataFrame function built from
Spark SQL expressions, so Catalyst plans it and it scales with the cluster.

Subpackages:

* ``sources``   -- reading report tables and landed text files, strict and
  lenient typed ingest, alert sinks.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- batch detectors and reports.
* ``plans``     -- named end-to-end jobs over a folder of tables or files.
* ``streaming`` -- Structured Streaming versions of the detectors.
"""

__version__ = "0.1.0"
