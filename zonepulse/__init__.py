"""zonepulse: zone-hour taxi demand analytics on Spark.

Cleans trip records, builds dense zone-hour panels, joins weather, collision
and calendar context, derives forecasting features, evaluates forecasts and
turns predictions into pressure rankings, trends, alerts and what-if tables.
Every step is a DataFrame transformation; see README.md for the job list.
"""

__version__ = "0.1.0"
