"""Cohort and trading-activity analytics for newly acquired merchants, on Spark.

The package turns an onboarding roster, a daily sales recap, a store directory
and subscription payments into per-merchant activity series, merchant
summaries and dated per-cohort onboarding and activity reports.  Everything is
expressed with the DataFrame API so that Catalyst plans it and the work is
partitioned and shuffled across the cluster.

Layout:

* ``functions``  column expressions shared by the operators (date parsing,
  rounding, guarded distinct counts).
* ``sources``    declared schemas, table readers and the sinks jobs write to.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      end-to-end batch jobs that read sources and write tables.
* ``streaming``  Structured Streaming versions of the incremental jobs.
* ``queries``    one ``(spark, tables_dir)`` entry point per named query.
"""

from cohortlens.config import ReportOptions

__all__ = ["ReportOptions"]
