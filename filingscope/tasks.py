"""Shipping task-side Python code to executors.

Modules whose functions run inside Spark tasks (pandas UDFs, ``mapInPandas``)
call :func:`ship_by_value` at import.  Their functions are then pickled with
their code, so executors can run them without this package being installed
there.  Such modules keep their task-side code self-contained.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
