"""What the operators of this package need from a session's Python workers."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame

_PACKAGE_PARENT = str(Path(__file__).resolve().parents[2])


def importable(df: DataFrame) -> DataFrame:
    """``df``, with the folder that holds this package on its Python workers' import path.

    On a cluster that installs the package, or ships it with ``--py-files``, the entry is harmless.
    """
    environment = df.sparkSession.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _PACKAGE_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _PACKAGE_PARENT])
    return df
