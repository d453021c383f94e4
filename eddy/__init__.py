"""eddy: composable PySpark operators for event streams, text feeds, market data and web analytics.

Every operator is a plain function ``DataFrame -> DataFrame`` (or a Column expression) built from Spark SQL,
Structured Streaming and MLlib, so Catalyst plans, prunes and pushes down the whole job. Ordered operators
take an explicit order column instead of relying on arrival order, and keyed running state is computed with
a skew-safe two-level scan (see :mod:`eddy.operators.scan`).
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions into Python tasks by value.

    Pandas UDFs and grouped-map functions defined here then run on executors that do not have the package
    installed; a cluster that installs it gets the same behaviour.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except Exception:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
