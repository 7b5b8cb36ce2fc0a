"""rivulet: named message streams on Apache Spark.

Messages are published to named streams and kept in an append-only log
(one Parquet table partitioned by stream).  Subscribers read the log as a
Structured Streaming source or as a batch table, filter messages on their
content, receive them as per-stream batches over tumbling windows or
one-second flushes, and run SQL over streams exposed as tables.

Subpackages:

* ``sources``    table schemas, batch and streaming readers of the log.
* ``functions``  column functions: JSON payload access, header lookup,
                 UTF-8 decoding, the ``MEL`` SQL function, glob patterns.
* ``operators``  DataFrame -> DataFrame building blocks: event de-duplication,
                 tumbling batches, event-time watermarks, subscription parsing.
* ``plans``      the jobs a data team runs over the log and the intake tables.
* ``streaming``  the live hub: publish, listen, query and their sinks.
"""

__all__ = ["session"]
