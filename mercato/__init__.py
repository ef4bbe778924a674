"""mercato: Spark jobs for an online shop's catalog, orders, stock and fulfilment.

Subpackages:

* ``sources``   – store tables with declared schemas, drop folders, queues
* ``functions`` – shared column expressions
* ``operators`` – DataFrame-to-DataFrame building blocks per domain
* ``plans``     – ready-made queries taking ``(spark, base_dir)``
* ``sinks``     – file and table writers
* ``streaming`` – Structured Streaming jobs (cache, lookups, ticket files)
"""
