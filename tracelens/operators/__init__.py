"""DataFrame operators over typed trace tables, grouped by analysis."""
