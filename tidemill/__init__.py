"""tidemill: batch and streaming analytics jobs written as PySpark DataFrame operators.

Modules
-------
- ``tidemill.session``      session defaults and the shared scratch/checkpoint folder.
- ``tidemill.sources``      table loading, file formats, catalog tables, JDBC.
- ``tidemill.functions``    column-expression helpers (URL hosts, fixed-point text, geometry).
- ``tidemill.operators``    reusable DataFrame operators (skew-safe ordering, ranking,
                            sampling, sliding windows, user-defined aggregates).
- ``tidemill.plans``        the domain jobs: clickstream sessions, weather ETL, taxi trips,
                            market baskets, graphs, text rankings, device telemetry, page views.
- ``tidemill.streaming``    Structured Streaming versions of the page-view and word-count jobs.
"""

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDFs and stateful processors defined here then run on executors that do not
    have the package installed (a cluster usually installs it; a notebook often does not).
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
