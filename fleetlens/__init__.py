"""fleetlens: fleet-wide storage-benchmark and cluster-health analytics on Spark.

Every job is a DataFrame -> DataFrame function.  Scalar arguments of the
single-cluster tools this library replaces (a cluster name, a run id, a node)
become grouping keys, so one job answers the question for a whole fleet.

Subpackages
-----------
sources    readers with explicit schemas for captured files and snapshot tables
functions  column-expression helpers (regex extraction, label selectors, sizes)
operators  the analytics: history, comparison, validation, inventory, health, logs
plans      end-to-end jobs that read tables, write outputs and return a result
streaming  Structured Streaming versions of the polling and ingest jobs
"""

__version__ = "0.1.0"
