"""Jobs: per-report entry points, the full run and incremental merging."""
