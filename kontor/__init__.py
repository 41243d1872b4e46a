"""kontor: bank transaction analytics on Spark.

The package reads a retail bank's dimension files and its transaction topic,
decodes and types the messages, enriches them from the dimension tables and
keeps batch and streaming reports. Every transformation is a plain
DataFrame-to-DataFrame function, so the same code serves a batch job over a
stored table and a Structured Streaming query over the live topic.

Layout:

* ``functions``  column expressions: message decoding, typed parsing, dates.
* ``sources``    readers for stored tables, delimited files, JDBC and the topic.
* ``sinks``      writers for report tables, JDBC tables and the topic.
* ``operators``  reusable relational building blocks (joins, sketches, graphs).
* ``plans``      the named jobs, each a function of (spark, data location).
* ``streaming``  the streaming jobs with checkpoints and replay-safe sinks.
* ``models``     Spark ML jobs over account behaviour.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's Python helpers to executors inside the pickled task.

    The functions that run in Python workers then work on executors that have
    no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
