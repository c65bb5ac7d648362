"""orderloom: a Spark-native loader for retail order-line feeds.

Order lines land as CSV text objects in an inbox. A load reads every object as
text lines in file order, drops each object's first (header) line, parses and
validates the rest, derives a line total and a value tier, checks the target
table's limits, keeps the last surviving line per (order_id, sub_category) and
upserts the winners into a keyed order table as a new table version.

Layout:

* ``functions``  Column -> Column expressions (trimming, number grammars, money).
* ``operators``  DataFrame -> DataFrame stages of the load.
* ``sources``    readers for inbox text objects and the wide store export.
* ``sinks``      the versioned Parquet order table, CSV extracts, JDBC merge.
* ``plans``      whole jobs and reports, and runners over a folder of tables.
* ``streaming``  the same load under Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
