"""Local-business activity analytics on Spark.

The package turns five raw exports (business listings, check-ins, tips, reviews and user accounts) into a
star-schema warehouse and answers dashboard questions about a city, a category, a postal code or a pair of
postal codes. Every step is a DataFrame plan: Catalyst pushes filters and column selection into the scans, and
the executors do all row work.

Layout:

- ``sources``: readers for the raw exports and writers for the warehouse (Parquet layout, JDBC).
- ``functions``: column expressions (date parsing, city cleaning, opening-day flags, the category classifier).
- ``operators``: reusable relational steps (scoped filters, star joins, cubes, ranks, duplicate merging).
- ``plans``: the warehouse build, the dashboard queries, reports and exports.
- ``streaming``: Structured Streaming jobs that keep facts current from arriving files.
"""

from localpulse.plans.warehouse import Warehouse, open_warehouse
from localpulse.session import build_session

__all__ = ["Warehouse", "build_session", "open_warehouse"]
