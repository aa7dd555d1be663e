"""Structured Streaming jobs: cleaning reports, roster records, daily points, referee workload."""
