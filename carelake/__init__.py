"""carelake: Spark jobs that clean, enrich and summarise patient, claim and procedure feeds.

The library is a set of DataFrame-to-DataFrame functions. They never create a
session, change its configuration or collect rows; callers decide where data
comes from and where results go.
"""

__all__ = ["rules", "functions", "sources", "operators", "plans", "streaming"]
