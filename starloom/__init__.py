"""starloom: a Spark-native star-schema loader.

starloom turns a normalized order-entry database (orders, order lines,
customers, products, addresses, cards, territories) into a star schema of
eight dimensions and one online-sales fact, checks it, publishes it
atomically and serves reports over it. Everything is expressed as lazy
DataFrame plans, so Catalyst prunes, pushes down and plans every step.

Layout:

* ``starloom.schemas``    declared source and warehouse schemas, keys, rules
* ``starloom.functions``  Column expressions (text cleaning, calendar, money)
* ``starloom.operators``  reusable DataFrame operators (keys, joins, allocation)
* ``starloom.sources``    readers and writers (Parquet, JDBC, JSON, CSV, snapshots)
* ``starloom.plans``      the table builders, checks, reports and warehouse jobs
* ``starloom.streaming``  the fact and daily revenue maintained from streams
"""

__version__ = "0.1.0"
