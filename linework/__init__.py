"""linework: batch and streaming analytics over text lines, delimited logs and tables, on Spark.

The package is organised as

* :mod:`linework.functions`: column expressions (split rule, strict integers, line formatting);
* :mod:`linework.sources`: line tables, text files, database tables;
* :mod:`linework.operators`: tokens, validation, aggregates, joins, ordering, sketches;
* :mod:`linework.sinks`: text and table outputs;
* :mod:`linework.plans`: the jobs, one function per job;
* :mod:`linework.streaming`: the same jobs over arriving data.
"""

__version__ = "0.1.0"
