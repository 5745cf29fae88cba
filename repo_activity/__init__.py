"""Repository activity analytics on Spark.

Turns landed pages of a code-repository events feed into a typed event
table and answers the questions a repository-activity dashboard asks of
it.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code serves batch jobs and Structured
Streaming, and Catalyst plans each job as a whole.

Sub-packages:

``sources``    declared schemas, scans and the partitioned event table
``functions``  column expressions (JSON shape checks, strict time parsing)
``operators``  feed assembly, flattening, budgeting and analytics
``plans``      end-to-end jobs that read a folder of tables
``streaming``  Structured Streaming versions of the ingest and dashboards
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
