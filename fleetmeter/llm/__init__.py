"""Operators that turn raw pages and documents into training data for language models.

Documents are rows with `doc_id` and `text` columns. Each operator selects only the columns it needs, so
extra columns never collide with its internal ones. Empty input produces empty output.

Group statistics are aggregated into a working table before being joined back to the rows. Both sides
of the join are then plain shuffles, so adaptive query execution can split skewed partitions.
"""
