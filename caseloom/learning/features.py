"""Column roles and feature vector assembly for training tables."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from caseloom.conventions import CASE_ID_COL, LABEL_COL, PROTECTED_COLS, WEEK_COL
from caseloom.functions.numbers import nan_as_null
from caseloom.functions.sql import (
    NUMERIC_OR_BOOLEAN_TYPES,
    STRING_TYPES,
    array_of,
    get_columns_by_type,
    quote,
)
from caseloom.sinks.records import Manifest

# MLlib trees require finite inputs, so values are clamped to this magnitude. Missing values map to a
# sentinel below that range, so a split can separate them from all real values, even negative infinity.
MAX_FEATURE_VALUE = 1e300
MISSING_SENTINEL = -1.5e300


@dataclass(frozen=True)
class FeatureRoles:
    """Names of the feature columns, in model input order, and of the key, label and group columns."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    key: str = CASE_ID_COL
    label: str = LABEL_COL
    group: str = WEEK_COL

    @classmethod
    def of(cls, df: DataFrame) -> "FeatureRoles":
        """Infer features from the schema: all numeric, boolean and string columns except key, label and week."""
        return cls(
            get_columns_by_type(df, NUMERIC_OR_BOOLEAN_TYPES, PROTECTED_COLS),
            get_columns_by_type(df, STRING_TYPES, PROTECTED_COLS),
        )

    @property
    def features(self) -> list[str]:
        """All feature names, numeric followed by categorical."""
        return [*self.numeric, *self.categorical]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the column roles so that new data can use the same feature layout."""
        Manifest(spark, path).commit(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureRoles":
        """Load the column roles written by :meth:`save`."""
        return cls(**Manifest(spark, path).load())


def build_training_frame(df: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Select the key, ``label``, ``week`` and the numeric and categorical feature arrays, preserving nulls and NaN."""
    return df.selectExpr(
        quote(roles.key),
        f"{quote(roles.label)} AS label",
        f"{quote(roles.group)} AS week",
        f"{array_of(map(quote, roles.numeric), 'double')} AS numeric_features",
        f"{array_of(map(quote, roles.categorical), 'string')} AS categorical_features",
    )


def build_feature_array(columns: Sequence[str]) -> Column:
    """Combine columns into an array of finite doubles, clamping extremes and filling missing values with a sentinel."""
    double_exprs = [nan_as_null(quote(column)) for column in columns]
    finite_exprs = [
        f"IF({x} IS NULL, {MISSING_SENTINEL}D, least(greatest({x}, -{MAX_FEATURE_VALUE}D), {MAX_FEATURE_VALUE}D))"
        for x in double_exprs
    ]
    return expr(array_of(finite_exprs, "double"))


def build_feature_vector(
    columns: Sequence[str],
    n_categories: Mapping[str, int],
    output_col: str,
    feature_array: Column | None = None,
) -> Column:
    """Assemble columns into a feature vector, marking those in ``n_categories`` as nominal attributes.

    Pass ``feature_array`` to reuse an existing :func:`build_feature_array` result for these columns.
    """
    attributes = {}
    for index, column in enumerate(columns):
        if column in n_categories:
            attributes.setdefault("nominal", []).append(
                {"idx": index, "num_vals": n_categories[column]}
            )
        else:
            attributes.setdefault("numeric", []).append({"idx": index})
    metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(columns)}}
    return array_to_vector(
        build_feature_array(columns) if feature_array is None else feature_array
    ).alias(output_col, metadata=metadata)
