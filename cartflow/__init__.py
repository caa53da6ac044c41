"""Clickstream analytics for online shops on Apache Spark.

Processes raw event files into clean events, sessions and conversion reports, and trains models that
predict cart abandonment.
"""

__version__ = "0.2.0"
