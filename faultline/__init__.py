"""faultline: earthquake feed ingestion and county risk scoring on Apache Spark.

The library turns landed earthquake feed rows (or saved GeoJSON feed
responses) and county boundary records into a keyed event table, assigns
events to the counties that strictly contain them, and publishes a 14-day
significant-event count and an explained risk score for every county.

Everything is expressed as DataFrame transformations so Catalyst can prune
columns, push filters into the Parquet scans and pick join strategies.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
