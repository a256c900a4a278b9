"""Air traffic flow analytics on Apache Spark: from raw flight exports to a warehouse, KPIs, streams and models."""

__version__ = "0.1.0"
