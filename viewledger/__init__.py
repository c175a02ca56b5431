"""Viewing analytics for pay-TV logs on Apache Spark.

Daily JSON logs are aggregated into a table of seconds watched per contract, day and content
category. Tastes (sets of watched categories), rankings, quartiles, customer segments and a few
ML models are derived from that table. A contract is one subscriber's account.
"""

__version__ = "0.1.0"
