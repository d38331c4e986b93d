"""Whole-job plans: publishing the lake, the batch run, catalog registration, incremental merges."""
