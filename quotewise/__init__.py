"""quotewise: market-tick analytics on Spark.

Batch operators and Structured Streaming jobs that turn raw quote messages
and vendor responses into typed ticks, compute per-symbol indicators and
anomaly flags, build market-wide bars, snapshots and rankings, evaluate
price alerts, value portfolios, and manage stored history.

Every operator is a ``DataFrame -> DataFrame`` function; jobs in
:mod:`quotewise.plans.jobs` read tables from a folder and wire operators
together.
"""

__version__ = "0.1.0"
