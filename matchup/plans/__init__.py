"""The basketball jobs, composed from ``matchup.operators``."""
