"""viewrec: page-view analytics and content recommendations on Spark.

The package turns a content tracker's page-view log into per-visitor,
per-item view counts, numbers visitors and items, trains a matrix
factorisation model with Spark MLlib and serves top-k recommendation lists.
Everything is expressed with the DataFrame API so Catalyst and AQE plan the
work; Python code runs on executors only where a built-in operator cannot
state the computation (block-wise vector scoring, mergeable sketches).

Subpackages:

* ``functions`` -- column expressions (content rules, count parsing, checks)
* ``sources``   -- readers and writers for the event log, CSV extracts,
  the people CSV and catalog tables
* ``operators`` -- reusable DataFrame operators (dense ids, hash splits,
  top-k, block-wise vector search, heavy hitters, co-occurrence)
* ``plans``     -- the jobs a data team runs, each as a function of a
  session and input paths
* ``streaming`` -- Structured Streaming versions of the view counts
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to executors.

    Operators that run Python on executors (``mapInPandas``,
    ``applyInPandas``, pandas UDFs) then work on a cluster whose Python
    workers do not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
