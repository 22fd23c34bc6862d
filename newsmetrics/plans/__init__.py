"""Stored builds: catalog tables, the three-step refresh, incremental merges and jobs."""
