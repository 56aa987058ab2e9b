"""perilscope: hazard activity analytics on Apache Spark.

Feeds of earthquake and weather-alert payloads, yearly storm-event extract files and
compute billing records are cleaned, checked and rolled up into one table of hazard
activity per region and UTC day, with reports on top regions, data quality and cost.
Every job is a composition of DataFrame operators, so Catalyst plans and optimises it.
"""

__version__ = "0.1.0"
