"""Send the library's executor-side Python helpers along with each task.

Grouped-map and map-in-pandas steps run Python on the executors. Registering a
module for pickling by value lets those steps run on a cluster where this package
is not installed on the workers.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_module(name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[name])
