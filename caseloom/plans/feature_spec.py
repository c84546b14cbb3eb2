"""Feature selection results, persisted so that new cases get exactly the same columns."""

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from caseloom.conventions import CASE_ID_COL
from caseloom.frames import Tables, get_shuffle_partitions
from caseloom.functions.sql import quote
from caseloom.operators.columns import mark_categoricals
from caseloom.operators.joins import merge_tables
from caseloom.operators.rollup import Aggregation, roll_up
from caseloom.operators.screening import CORRELATED, KEPT
from caseloom.sinks.records import Manifest

UNPAIRED = "unpaired"


@dataclass(frozen=True)
class FeatureCandidate:
    """A candidate column of the wide table, with its lineage and selection status.

    ``statistic`` is ``None`` for a column that is not aggregated. ``null_ratio`` is measured in the
    feature's own table, before any join.
    """

    name: str
    table: str
    column: str
    statistic: str | None
    dtype: str
    null_ratio: float | None
    fate: str
    lost_to: str | None = None

    @property
    def summary(self) -> Aggregation | None:
        """The aggregation that produces this feature, if any."""
        return Aggregation(self.statistic, self.column) if self.statistic else None

    @property
    def own_name(self) -> str:
        """The feature's column name in its per-case table, before the join."""
        return self.summary.name if self.statistic else self.column


@dataclass(frozen=True)
class FeatureSpec:
    """All candidate features in column order, including dropped ones."""

    features: tuple[FeatureCandidate, ...]
    file_order: bool = False

    @property
    def kept(self) -> list[FeatureCandidate]:
        """The features that passed every selection rule."""
        return [feature for feature in self.features if feature.fate == KEPT]

    def kept_by_table(self) -> dict[str, list[FeatureCandidate]]:
        """Group the selected features by source table, omitting tables with none."""
        features_by_table = {}
        for feature in self.kept:
            features_by_table.setdefault(feature.table, []).append(feature)
        return features_by_table

    def source_tables(self) -> dict[str, str]:
        """Map each selected feature to its source table."""
        return {feature.name: feature.table for feature in self.kept}

    def pruned(
        self, dropped_to_preferred: Mapping[str, str], unpaired: Collection[str] = ()
    ) -> "FeatureSpec":
        """Return a copy with the given features marked as dropped, either as correlated or as in no correlated pair."""
        statuses = dict.fromkeys(unpaired, UNPAIRED) | dict.fromkeys(
            dropped_to_preferred, CORRELATED
        )
        features = (
            (
                replace(
                    feature,
                    fate=statuses[feature.name],
                    lost_to=dropped_to_preferred.get(feature.name),
                )
                if feature.name in statuses
                else feature
            )
            for feature in self.features
        )
        return replace(self, features=tuple(features))

    def roll_up(self, tables: Tables) -> Tables:
        """Aggregate typed source tables to one row per case, computing only the selected features."""
        per_case_tables = {}
        for table, features in self.kept_by_table().items():
            aggregations = [
                feature.summary for feature in features if feature.statistic
            ]
            per_case_tables[table] = (
                roll_up(tables[table], aggregations) if aggregations else tables[table]
            )
        return per_case_tables

    def blocks(self, per_case_tables: Tables) -> Tables:
        """Project each per-case table to its selected features, using the saved names and types."""
        return {
            table: per_case_tables[table].selectExpr(
                CASE_ID_COL,
                *[
                    f"CAST({quote(f.own_name)} AS {f.dtype}) AS {quote(f.name)}"
                    for f in features
                ],
            )
            for table, features in self.kept_by_table().items()
        }

    def attach(self, cases_df: DataFrame, per_case_tables: Tables) -> DataFrame:
        """Join the selected features onto the cases and mark string features as categorical."""
        # Large joins need this shuffle anyway. Broadcast joins would leave wide rows in the narrow input's few partitions.
        repartitioned_df = cases_df.repartition(
            get_shuffle_partitions(cases_df.sparkSession), CASE_ID_COL
        )
        return mark_categoricals(
            merge_tables(repartitioned_df, self.blocks(per_case_tables))
        )

    def to_dict(self) -> dict:
        """Convert the spec to a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> "FeatureSpec":
        """Build a spec from the output of :meth:`to_dict`."""
        return cls(
            tuple(FeatureCandidate(**feature) for feature in data["features"]),
            data["file_order"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the spec to a dedicated path."""
        Manifest(spark, path).commit(self.to_dict())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSpec":
        """Load a spec written by :meth:`save`."""
        return cls.from_dict(Manifest(spark, path).load())
