"""clickledger: a PySpark library for a web shop's sales and traffic warehouse.

It turns raw shop tables (sessions, pageviews, orders, items, refunds,
products) into an item-level sales fact and a session-level traffic fact,
keeps both current from streams of new rows, and derives monthly, yearly
and weekly marts and the reports read off them.  It also carries the
incident, marketplace and nested-document jobs of the same warehouse.

Everything runs as Spark DataFrame plans: no Python UDF sits on a hot path.
"""

__version__ = "0.1.0"
