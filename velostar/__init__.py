"""velostar: a Spark-native warehouse for bike-sharing availability feeds.

Daily feed documents of two station networks ("paris" and "nantes"), the
address list that places the nantes stations in communes and the national
commune register are consolidated into dated tables, a star schema
(``dim_city``, ``dim_station``, ``fact_station_statement``) and reports.

Every job is a function of a ``SparkSession`` and a folder of feed tables and
returns a lazy ``DataFrame``; nothing is collected on the driver.
"""

__all__ = ["networks", "sources", "functions", "operators", "plans", "streaming"]
