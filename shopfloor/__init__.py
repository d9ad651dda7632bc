"""shopfloor: retail sales data centralisation on Apache Spark.

The package lands raw retail sources (legacy customer and sale-line tables,
the card-details document, the store API log, the product export and the
date-details export), cleans them with native Spark column expressions,
builds a typed star schema with checked keys, and reports on revenue,
channels, stores, staff and the time between sales.

Importing the package does no I/O and starts no Spark session.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
