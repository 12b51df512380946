"""shelfwise: marketplace fulfilment analytics on Spark.

The package turns landed marketplace feeds (assembly tasks, status lookups,
supplies, reshipments, acceptance-act workbooks, stock feeds) into keyed
tables and reports, written as DataFrame -> DataFrame operators:

* ``sources``   - readers for landed feeds and stored tables
* ``functions`` - column expressions (codes, prices, times, act dates)
* ``operators`` - relational building blocks (filters, joins, aggregates)
* ``sinks``     - keyed upserts, appends and report export
* ``plans``     - end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming`` - incremental versions of the keyed loads
"""

__all__ = ["session"]
