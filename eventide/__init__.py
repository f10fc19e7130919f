"""eventide: event-time e-commerce analytics on Apache Spark.

Operators are plain functions from DataFrame to DataFrame.  They cover
trending items and pages, page views and unique visitors, marketing and ad
reports, click-fraud capping, login-attack patterns, order timeouts and
payment reconciliation, for batch tables and Structured Streaming alike.
"""

__version__ = "0.1.0"
