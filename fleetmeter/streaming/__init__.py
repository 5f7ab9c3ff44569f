"""Streams that incrementally update stored tables, and feeds that publish closed periods.

Billing rows can arrive months late and samples hours late. A table that must include all late data cannot use a
watermark, so Spark's state store would have to retain every group indefinitely. These streams instead keep partial
aggregates in time-partitioned tables, and each micro-batch either appends or rewrites only the affected periods.
The `feeds` make the opposite trade-off: they wait for a configured delay, publish once, and quarantine late rows.
"""
