"""adpulse: advertising analytics on Spark.

Raw impression, campaign and user files go in; validated relational tables,
campaign reports, sessionised engagement data and quality reports come out.
Every job is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst can prune, push down and plan each one.
"""

__version__ = "0.1.0"
