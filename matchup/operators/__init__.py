"""Generic DataFrame -> DataFrame operators for two-sided events.

None of them knows basketball column names; the jobs in ``matchup.plans``
pass names and thresholds in.
"""
