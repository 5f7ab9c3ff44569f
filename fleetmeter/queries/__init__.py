"""Predefined queries over a data directory that stores each table as `<name>.parquet`.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write its output to
a new directory under the cluster's shared working directory. The `.sql` files contain equivalent DuckDB
queries, and the tests check that both produce the same results.
"""

from datetime import UTC, datetime, timedelta

# Timestamp of the data directory's snapshot. Time-dependent queries accept a `run_time` override.
SNAPSHOT_TIME = datetime(2026, 2, 10, 12, tzinfo=UTC)

# Streams replay a snapshot in arrival order: historical data, then the last day, then the last two hours.
ARRIVAL_CUTOFFS = (
    SNAPSHOT_TIME - timedelta(days=1),
    SNAPSHOT_TIME - timedelta(hours=2),
)
