"""eddyline: batch and stream analytics jobs on Spark.

Operators take and return DataFrames; jobs in :mod:`eddyline.plans` combine them over
named input tables. Code that runs inside Python workers (pandas functions, stateful
processors, sink clients) is shipped to executors by value, so the package only needs
to be importable where the job is submitted; installing it on the executors (or passing
it with ``--py-files``) works as well.
"""

__version__ = "0.1.0"


def _ship_to_workers() -> None:
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_to_workers()
