"""shipmart: order-to-delivery analytics on Spark.

The package turns four messy exports of a parts distributor (sales orders,
warehouse task confirmations, transport tracking and carrier invoices) plus two
lookup tables into a shipment-level star schema, then checks and measures it.

Layout:

* ``functions``  - Column expressions: parsing of the export text, row measures.
* ``sources``    - File readers and writers: CSV and XLSX exports, validation,
                   landing copies, raw and published tables.
* ``operators``  - DataFrame -> DataFrame transforms: staging, aggregation,
                   joins, the fact and dimensions, quality checks and KPIs.
* ``plans``      - Runnable jobs that read a source folder and compose the
                   operators into one logical plan per output.
* ``streaming``  - Structured Streaming jobs that keep aggregates current while
                   exports arrive in batches.
"""

import sys

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's functions to Python workers by value.

    The decoders that run inside ``mapInPandas`` then work on executors where
    the package is not installed; workers only need pandas and pyarrow.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
