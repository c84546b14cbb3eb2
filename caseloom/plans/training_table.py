"""Build the training table from a catalog, converting dates to relative days and pruning correlated columns."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from caseloom.frames import cached
from caseloom.learning.features import FeatureRoles
from caseloom.operators.columns import to_relative_days
from caseloom.operators.pruning import prune_correlated
from caseloom.plans.feature_spec import FeatureSpec
from caseloom.plans.feature_table import (
    DEFAULT_OPTIONS,
    BuildOptions,
    FeatureBuild,
    FeatureTable,
)
from caseloom.session import set_codegen_method_limit
from caseloom.sinks.tables import Table
from caseloom.sources.catalog import Catalog


@dataclass(frozen=True)
class TrainingTable:
    """A persisted model-ready table. ``version`` is unique per write and links models to their training data."""

    frame: DataFrame
    roles: FeatureRoles
    spec: FeatureSpec
    version: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainingTable":
        """Load a table written by :func:`build_training_table`."""
        table = Table(spark, path)
        df, metadata = table.read(), table.notes()
        version = table.folders()[0].rpartition("/")[2]
        return cls(
            df,
            FeatureRoles(**metadata["roles"]),
            FeatureSpec.from_dict(metadata["spec"]),
            version,
        )


@contextmanager
def selected_features(
    spark: SparkSession,
    catalog: Catalog,
    options: BuildOptions = DEFAULT_OPTIONS,
    only: Column | None = None,
    prune: bool = True,
) -> Iterator[FeatureTable]:
    """Yield the selected features without writing them, keeping their inputs cached until the context exits."""
    set_codegen_method_limit(spark)
    with FeatureBuild(spark, catalog, options).assembled(only) as features:
        candidates_df = to_relative_days(features.frame)
        if not prune:
            yield FeatureTable(candidates_df, features.spec)
            return
        with cached(candidates_df):
            yield pruned(FeatureTable(candidates_df, features.spec), options)


def pruned(features: FeatureTable, options: BuildOptions) -> FeatureTable:
    """Apply the configured pruning strategy. Dates must already be converted to relative days."""
    if options.pruning == "none":
        return features
    keep_strategy = "most_distinct" if options.pruning == "most_distinct" else "first"
    pruning_result = prune_correlated(
        features.frame, rules=options.rules, keep=keep_strategy
    )
    pruned_df = pruning_result.apply(
        features.frame, only_correlated=options.pruning == "only_correlated"
    )
    return FeatureTable(
        pruned_df,
        features.spec.pruned(
            pruning_result.lost_to, set(pruning_result.kept()) - set(pruned_df.columns)
        ),
    )


def write_training_table(
    features: FeatureTable, path: str, build_signature: dict | None = None
) -> TrainingTable:
    """Write selected features with their roles, spec and the ``build_signature`` that identifies them for reuse."""
    spark = features.frame.sparkSession
    roles = FeatureRoles.of(features.frame)
    metadata = {
        "roles": asdict(roles),
        "spec": features.spec.to_dict(),
        "recipe": build_signature,
    }
    Table(spark, path).write(features.frame, metadata)
    return TrainingTable.load(spark, path)


def build_training_table(
    spark: SparkSession,
    catalog: Catalog,
    path: str,
    options: BuildOptions = DEFAULT_OPTIONS,
    only: Column | None = None,
    prune: bool = True,
    reuse: bool = False,
) -> TrainingTable:
    """Build and write the training table, with each column's role and each candidate's selection status.

    With ``only``, cases that don't match the filter are excluded from both feature selection and the output.
    With ``reuse``, an existing table at ``path`` is returned if it was built from the same files and settings.
    """
    table = Table(spark, path)
    build_signature = {"options": asdict(options), "only": str(only), "prune": prune}
    if reuse:
        build_signature["inputs"] = catalog.fingerprint(spark)
        if table.notes().get("recipe") == build_signature:
            return TrainingTable.load(spark, path)
    with selected_features(spark, catalog, options, only, prune) as features:
        return write_training_table(features, path, build_signature)
