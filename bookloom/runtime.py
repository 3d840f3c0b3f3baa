"""Make the package's Python code available to executors.

Functions that run in Python workers (archive reading, markup parsing, speech) are
defined in this package. Registering the package for pickling by value sends their
code with each task, so executors need no installed copy of the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_registered = False


def ship_package() -> None:
    global _registered
    if not _registered:
        cloudpickle.register_pickle_by_value(sys.modules["bookloom"])
        _registered = True
