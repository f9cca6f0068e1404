"""Spark jobs for order tables, request topics and an order-feed service.

Subpackages: ``sources`` (reading tables, topics, JDBC, polling),
``functions`` (column expressions for JSON and text), ``operators``
(DataFrame-to-DataFrame operators), ``streaming`` (checkpointed streaming
jobs) and ``plans`` (the jobs, each a function of a session and a data
folder).
"""

__version__ = "0.1.0"
