"""tidewater: a Spark-native maritime lake.

Lands vessel events (port visits, loitering, tracking gaps) and hourly marine
weather into day-partitioned bronze, silver and gold tables, and answers
operational questions over them with DataFrame plans that run unchanged on one
machine or a large cluster.
"""

__version__ = "0.1.0"
