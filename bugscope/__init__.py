"""bugscope: bug-tracker analytics on Spark.

Profiles bug-tracker exports into per-dataset metrics, keeps them in a
metric store partitioned by dataset, and merges the store into
cross-tracker totals, shares, series and rankings. Every job is a lazy
DataFrame plan; only the writers run actions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
