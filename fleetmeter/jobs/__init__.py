"""Job entry points. Each reads its sources, applies the transformations, writes its outputs and returns the result."""
