"""Spark-native analytics for multi-store food delivery orders.

The package turns the business tables of a delivery service (stores, users,
staff, catalog, orders, the recorded order-state history, the raw event bus
log, the API request log and work-queue messages) into reports, audits, keyed
batch changes and order lifecycles.  Every operator is a ``DataFrame ->
DataFrame`` function built from Spark's own operators, so Catalyst prunes
columns, pushes filters into the Parquet scan and plans the shuffles.

Layout:

* ``sources``   - table schemas, loading, JSON Lines snapshots and reloads.
* ``functions`` - Column expressions shared by the operators (JSON fields,
  state vocabularies, text normalisation).
* ``operators`` - the reports, audits, intakes, keyed changes and the
  lifecycle fold.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``plans``     - end-to-end jobs ``(spark, root) -> DataFrame`` that read the
  tables under ``root`` and run one operator chain.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
