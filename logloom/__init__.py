"""logloom: Spark DataFrame jobs for mobile ad-request logs and text corpora.

The library reduces wide request logs to per-consumer time series (filter one
traffic class, normalise the request time, drop hyperactive consumers, attach a
content category, cluster by consumer and sort by time), runs that reduction
once or day by day, and counts words across large text collections.  Every
operator is a function from DataFrame to DataFrame built from Spark's own
expressions, so Catalyst keeps filters at the scan, prunes columns and picks
join strategies.
"""

__version__ = "0.1.0"
