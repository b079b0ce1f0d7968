"""daybook: a Spark-native daily orders and revenue job with data-quality tooling.

The library reads a landing zone of delivered order and order-item files (as loaded line
tables), cleans and types every field, keeps the latest version of each order, quarantines
invalid and orphaned rows with a reason code, and produces daily revenue, quality reports,
SQL-style staging models, audits, incremental merges and streaming variants of the job.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's built-in
expressions, so Catalyst plans the whole job and the work runs on the executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming"]
