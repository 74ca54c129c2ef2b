"""engagekit: engagement analytics for photo-sharing networks on Apache Spark.

Every analysis is a function from DataFrames to a lazy DataFrame, built only
from Spark's own expressions so that Catalyst can push filters and column
pruning into the Parquet scans and keep the work inside whole-stage codegen.

Subpackages:

* ``sources``   -- table schemas, loading with schema checks, snapshots.
* ``functions`` -- shared column helpers: exact rounding, scale-safe dense
  rank, null-aware NOT IN, per-group top-k, time labels.
* ``operators`` -- the analyses: data quality, user activity, content,
  follow graph, audiences, lifecycle and approximate dashboards.
* ``streaming`` -- Structured Streaming and incremental merge jobs.
* ``plans``     -- jobs that read a network folder and run one analysis, and
  the report refresh that writes every answer from one snapshot.
"""

__version__ = "0.1.0"
