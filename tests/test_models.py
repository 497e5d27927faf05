"""Classifier features against reference SQL, their laws, and the fitted models against chance."""

from __future__ import annotations

import numpy as np
import pytest

from threatlens.operators import features as feat


def test_index_ties_go_to_smaller_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c"]], "attack_type string")
    got = {r.value: r.category_index for r in feat.index_categories(df, ["attack_type"]).collect()}
    assert got == {"c": 0, "a": 1, "b": 2}
