"""landfall: a Spark-native toolkit for landing, loading, exporting and reconciling
customer and transaction feeds.

The package is organised the way a data team maintains such a job:

* ``functions``  column expressions (record splitting, typed decoding, normalisation,
  run stamps) that stay inside Spark's generated code;
* ``sources``    readers for landed delimited files, text tables and catalog tables;
* ``sinks``      writers for CSV / JSON snapshots, managed tables and partitioned
  text history tables;
* ``operators``  reusable DataFrame operators (malformed-row handling, latest version
  per key, skew-aware joins, connected components, segmented running sums);
* ``plans``      the jobs themselves, each a function of ``(spark, base_dir)``;
* ``streaming``  Structured Streaming versions of the ingest and merge jobs.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming", "workspace"]
