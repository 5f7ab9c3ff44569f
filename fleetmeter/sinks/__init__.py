"""Writers for reports, notices and incrementally updated tables."""
