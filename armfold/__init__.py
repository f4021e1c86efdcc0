"""Thompson-sampling bandit analytics on Spark.

Events say that a variant (an *arm*) of an experiment (an *issue*) was shown
(``draw``) or succeeded (``reward``).  The package folds them, in log order, into
two weights per arm, scores every update with a reproducible Beta sample, and
answers the lookups, snapshots and reports built on that state, in batch and
with Structured Streaming.

Layout:

* ``sources``   -- reading the tables with declared schemas, strict JSON decoding,
                   message-record encoding and the sinks.
* ``functions`` -- column expressions: the seeded Beta sampler and Beta
                   distribution helpers.
* ``operators`` -- DataFrame-to-DataFrame steps: validation, deltas, the ordered
                   fold, compaction, registry joins, posterior statistics, reports.
* ``plans``     -- named jobs over a folder of tables, each ``(spark, tables_dir)``.
* ``streaming`` -- the continuous fold and the views maintained from it.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python
    workers, so executors need not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
