"""Business logic for each analysis, written as DataFrame transformations independent of storage paths."""
