"""Features of the attack-session classifiers.

Model-ready sessions are split by a seeded key hash, so the split does not
depend on partitioning. Categories are indexed by falling training frequency
(ties by value), one-hot encoded with the last level dropped, assembled after
the numeric columns and standardized with training-row statistics. All of it is
MLlib stages fitted on the training rows only; unseen categories drop the row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.operators.prepare import keep_attack_types
from threatlens.operators.sampling import fold_index, split_label
from threatlens.schemas import (
    ATTACK_SESSIONS,
    INDEXED_COLUMNS,
    MIXED_CATEGORICAL,
    MODEL_ATTACK_TYPES,
    NUMERIC_FEATURES,
    OUTCOME_CATEGORICAL,
)


def model_ready_sessions(sessions: DataFrame, types: Sequence[str] = MODEL_ATTACK_TYPES) -> DataFrame:
    """Sessions of the model classes with no null in any column."""
    return keep_attack_types(sessions, "attack_type", types).dropna(how="any", subset=ATTACK_SESSIONS.fieldNames())


def train_test_split(ready: DataFrame, train: float = 0.8, seed: int = 42, folds: int = 3) -> DataFrame:
    """Add ``split`` ('train' / 'test', by seeded hash) and a hash-based CV ``fold``."""
    return split_label(ready, train, seed, key="session_id").withColumn("fold", fold_index(seed, "session_id", folds))


def index_categories(train: DataFrame, columns: Sequence[str] = INDEXED_COLUMNS) -> DataFrame:
    """Per column and value: training frequency and index by falling frequency, ties by value."""
    long = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("cv")
    ).select("cv.column_name", "cv.value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    # One window partition per column, over its distinct values only.
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))) - 1
    return counts.withColumn("category_index", rank.cast("int"))


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns make a model's label and feature vector."""

    label: str
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = MIXED_CATEGORICAL

    def indexer(self) -> StringIndexer:
        cats = list(self.categorical)
        return StringIndexer(
            inputCols=[self.label, *cats],
            outputCols=["label", *[f"{c}_idx" for c in cats]],
            stringOrderType="frequencyDesc",
            handleInvalid="skip",
        )


MIXED = FeatureSpec(label="attack_type", categorical=MIXED_CATEGORICAL)
NUMERIC_ONLY = FeatureSpec(label="attack_type", categorical=())
OUTCOME = FeatureSpec(label="outcome", categorical=OUTCOME_CATEGORICAL)


def fit_features(split: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit the indexers and encoders of ``spec`` on the training rows.

    A column with L training values gets L-1 one-hot slots; a column with a
    single training value therefore contributes none and is left out.
    """
    train = split.where(F.col("split") == "train")
    indexer = spec.indexer().fit(train)
    levels = dict(zip(spec.categorical, indexer.labelsArray[1:]))
    encoded = [c for c in spec.categorical if len(levels[c]) >= 2]
    stages = [indexer]
    if encoded:
        encoder = OneHotEncoder(
            inputCols=[f"{c}_idx" for c in encoded], outputCols=[f"{c}_vec" for c in encoded], dropLast=True
        )
        stages.append(encoder.fit(indexer.transform(train)))
    stages.append(VectorAssembler(inputCols=[*spec.numeric, *[f"{c}_vec" for c in encoded]], outputCol="features"))
    return PipelineModel(stages=stages)


def label_names(model: PipelineModel) -> list[str]:
    """Class names by label index (index 0 is the most frequent training class)."""
    return list(model.stages[0].labelsArray[0])


def fit_scaler(featured: DataFrame):
    """Standardizer fitted on training rows: centred, divided by the sample deviation (0 when it is 0)."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    return scaler.fit(featured.where(F.col("split") == "train"))


def as_arrays(df: DataFrame, vector: str, name: str) -> DataFrame:
    return df.select("session_id", "split", "label", vector_to_array(vector).alias(name))


def feature_width(ready: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, categorical: Sequence[str] = MIXED_CATEGORICAL) -> DataFrame:
    """Numeric count plus, per categorical column, max(1, distinct values - 1), in one aggregate."""
    width = F.lit(len(numeric)).cast("long")
    for c in categorical:
        width = width + F.greatest(F.count_distinct(c) - 1, F.lit(1))
    return ready.agg(width.cast("long").alias("width"))


def slot_sources(featured: DataFrame, spec: FeatureSpec) -> list[str]:
    """Source column of each assembled vector slot, from the assembler's attribute metadata."""
    attrs = featured.schema["features"].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    sources = []
    for _, name in slots:
        owner = next((c for c in spec.categorical if name.startswith(f"{c}_vec")), None)
        sources.append(owner if owner is not None else name)
    return sources
