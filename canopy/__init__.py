"""Plantation analytics on Spark.

DataFrame operators that roll trees up into lot and farm summaries, score yield,
quality and harvest readiness, triage security events, flag weather, answer
area, distance and containment questions on WGS 84 coordinates, load and audit
the registry tables, and summarise query and request latency logs, in batch
and as streams.  Every operator works on all farms at once.
"""

__version__ = "0.1.0"
