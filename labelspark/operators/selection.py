"""Training-data selection: split, folds, feature vectors and the parameter grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelspark.functions.keys import split_bucket
from labelspark.operators.ordering import contiguous_folds
from labelspark.sources.stages import StageWriter

# Feature sets, each extending the previous one: word origin, then line, then area.
FEATURE_SETS = {
    "word": ("scaled_word_x0", "scaled_word_y0"),
    "line": ("scaled_word_x0", "scaled_word_y0", "scaled_line_x0", "scaled_line_y0"),
    "area": ("scaled_word_x0", "scaled_word_y0", "scaled_line_x0", "scaled_line_y0",
             "scaled_area_x0", "scaled_area_y0"),
}

# Grid exponents (base 2), each list descending: C from 2^14 to 2^-5, gamma from 2^2 to 2^-15.
C_EXPONENTS = tuple(range(14, -6, -1))
GAMMA_EXPONENTS = tuple(range(2, -16, -1))


def train_test_split(df: DataFrame, fraction: float = 0.3, seed: int = 42,
                     id_col: str = "id") -> DataFrame:
    """Flag rows as train or test from a seeded hash of their id (same id, same flags)."""
    h = split_bucket(seed, F.col(id_col))
    is_train = h < F.lit(int(round(fraction * 10000)))
    return df.withColumn("is_train", is_train).withColumn("is_test", ~is_train)


def split_counts(split: DataFrame) -> DataFrame:
    return split.agg(F.count_if("is_train").alias("n_train"), F.count_if("is_test").alias("n_test"))


def label_index(df: DataFrame, label_col: str = "label") -> DataFrame:
    """0-based position of each distinct label in code-point order.

    The label set is the set of field names, so this table is tiny.
    """
    labels = df.select(label_col).distinct()
    return labels.withColumn("label_index",
                             (F.row_number().over(Window.orderBy(label_col)) - 1).cast("int"))


def feature_vectors(df: DataFrame, sets: dict = FEATURE_SETS) -> DataFrame:
    """One row per input row and feature set, with the feature array."""
    vecs = F.array(*[F.struct(F.lit(name).alias("feature_set"),
                              F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))
                     for name, cols in sets.items()])
    return df.withColumn("_fs", F.explode(vecs)).select("*", "_fs.*").drop("_fs")


def assign_folds(train: DataFrame, k: int = 4, stages: StageWriter | None = None) -> DataFrame:
    """Four contiguous folds of the train rows in (id, label) order."""
    return contiguous_folds(train, ["id", "label"], k, stages)


def param_grid(spark: SparkSession, c_exponents=C_EXPONENTS,
               gamma_exponents=GAMMA_EXPONENTS) -> DataFrame:
    """Grid cells ``(rank, C, gamma)``; C varies slowest, both descending."""
    n_g = len(gamma_exponents)
    cells = [(i * n_g + j, float(2.0 ** ce), float(2.0 ** ge))
             for i, ce in enumerate(c_exponents) for j, ge in enumerate(gamma_exponents)]
    return spark.createDataFrame(cells, "rank int, C double, gamma double")
