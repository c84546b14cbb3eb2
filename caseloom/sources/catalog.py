"""The catalog of input tables for a build, and its configuration file."""

import hashlib
import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from caseloom.conventions import ORDINAL_COLS
from caseloom.frames import run_concurrently
from caseloom.functions.sql import quote
from caseloom.sinks.tables import Table
from caseloom.sources.files import Location
from caseloom.sources.scan import ROW_ORDER, Shards

# The tables of a standard export, in join order.
STANDARD_TABLES = (
    "case_base",
    "static_cb_0",
    "static_0",
    "applprev_1",
    "tax_registry_a_1",
    "tax_registry_b_1",
    "credit_bureau_a_1",
    "person_1",
    "deposit_1",
    "credit_bureau_a_2",
    "applprev_2",
)

TABLE_GLOB_SUFFIX = "{,.parquet,_[0-9]*}"


@dataclass(frozen=True)
class TableSpec:
    """Specification of an input table.

    ``pattern`` is a glob relative to the catalog root. ``depth`` is ``None`` for the base table, 0 for
    at most one row per case, 1 for many rows per case and 2 for many per depth-1 record. If ``stored``
    is set, ``pattern`` is instead the full path of a :class:`Table`, whose latest snapshot is read.
    ``order_by`` lists the tie-breaker columns that pick the last row when record ordinals are equal.
    """

    name: str
    pattern: str
    depth: int | None
    stored: bool = False
    order_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.depth not in (None, 0, 1, 2):
            raise ValueError(
                f"table {self.name}: depth must be 0, 1, 2 or absent, not {self.depth!r}"
            )

    @classmethod
    def named(cls, name: str, **overrides) -> "TableSpec":
        """Build a spec from a name, inferring the depth from its suffix and a glob for one file or numbered shards."""
        depth_match = re.search(r"_([012])\Z", name)
        defaults = {
            "pattern": name + TABLE_GLOB_SUFFIX,
            "depth": int(depth_match[1]) if depth_match else None,
        }
        return cls(
            name,
            **{
                **defaults,
                **overrides,
                "order_by": tuple(overrides.get("order_by", ())),
            },
        )

    @property
    def is_history(self) -> bool:
        """Whether the table can have multiple rows per case."""
        return bool(self.depth)

    def locations(self, spark: SparkSession, root: str) -> list[Location]:
        """List the table's files and directories. Raise ``FileNotFoundError`` if the table is missing.

        The default pattern accepts a single file or shards named ``<name>_<digits>``, but not both.
        """
        if self.stored:
            return [
                Location(spark, folder)
                for folder in Table(spark, self.pattern).folders()
            ]
        glob = Location(spark, root) / self.pattern
        matches = glob.matches()
        if self.pattern == self.name + TABLE_GLOB_SUFFIX:
            matches = [
                match
                for match in matches
                if re.fullmatch(r"(_\d+)?(\.parquet)?", match.name[len(self.name) :])
            ]
            if len(matches) > 1 and any(
                match.name.removesuffix(".parquet") == self.name for match in matches
            ):
                raise ValueError(
                    f"table {self.name} is there more than once: {[match.name for match in matches]}"
                )
        if not matches:
            raise FileNotFoundError(f"table {self.name}: no file matches {glob.path}")
        return matches


@dataclass(frozen=True)
class Catalog:
    """Named tables under a root directory, in join order."""

    root: str
    tables: tuple[TableSpec, ...]

    def __post_init__(self) -> None:
        names = [table.name for table in self.tables]
        if len(set(names)) < len(names):
            raise ValueError(f"table names must differ: {names}")

    @classmethod
    def at(cls, root: str, *names: str) -> "Catalog":
        """Create a catalog of the named tables under ``root``, defaulting to all standard tables."""
        return cls(
            root, tuple(TableSpec.named(name) for name in names or STANDARD_TABLES)
        )

    @classmethod
    def from_config(cls, spark: SparkSession, path: str) -> "Catalog":
        """Load a catalog from a JSON or YAML file with ``root`` and a list of ``tables``.

        Each table needs a ``name``, plus ``pattern`` and ``depth`` if they can't be inferred from it.
        """
        text = Location(spark, path).read_text()
        config = json.loads(text) if path.endswith(".json") else _parse_yaml(text)
        return cls(
            config["root"],
            tuple(TableSpec.named(**table) for table in config["tables"]),
        )

    def save_config(self, spark: SparkSession, path: str) -> None:
        """Write this catalog to a new JSON configuration file."""
        Location(spark, path).publish_text(json.dumps(asdict(self), indent=2))

    def with_table(self, table: TableSpec, after: str) -> "Catalog":
        """Return a copy of this catalog with ``table`` inserted directly after the named table."""
        index = [spec.name for spec in self.tables].index(after) + 1
        return Catalog(self.root, (*self.tables[:index], table, *self.tables[index:]))

    @property
    def base(self) -> TableSpec:
        """The base table that defines the cases."""
        base_tables = [table for table in self.tables if table.depth is None]
        if len(base_tables) != 1:
            raise ValueError(
                f"exactly one table must have no depth, found {[table.name for table in base_tables]}"
            )
        return base_tables[0]

    @property
    def sources(self) -> list[TableSpec]:
        """The feature source tables."""
        return [table for table in self.tables if table.depth is not None]

    @property
    def parents(self) -> dict[str, str]:
        """Mapping from each depth-2 table ``x_2`` to its parent ``x_1``, if the parent is in the catalog."""
        depth_one_names = {table.name for table in self.tables if table.depth == 1}
        candidates = {
            table.name: table.name.removesuffix("2") + "1"
            for table in self.tables
            if table.depth == 2
        }
        return {
            child: parent
            for child, parent in candidates.items()
            if parent in depth_one_names
        }

    def find(self, spark: SparkSession) -> dict[str, Shards]:
        """Discover every table's shards. If a table is missing, the error names it."""

        def find_shards(table: TableSpec) -> tuple[str, Shards]:
            return table.name, Shards.at(
                spark, [match.path for match in table.locations(spark, self.root)]
            )

        return dict(run_concurrently(spark, find_shards, self.tables))

    def read_stored(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read every table with its source data types."""
        return {name: shards.stored() for name, shards in self.find(spark).items()}

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read every table, casting columns by naming convention."""
        return {name: shards.typed() for name, shards in self.find(spark).items()}

    def read_ordered(
        self, spark: SparkSession, use_file_order: bool = False
    ) -> dict[str, DataFrame]:
        """Read every table with the types and row ordering needed for rollups.

        A history table gets a physical row order column if it has no record ordinals or if
        ``use_file_order`` is set.
        """
        shards_by_table = self.find(spark)
        tables = {}
        for table in self.tables:
            shards = shards_by_table[table.name]
            has_ordinals = all(ORDINAL_COLS[0] in scan.columns for scan in shards.scans)
            tables[table.name] = shards.typed(
                with_row_order=table.is_history and (use_file_order or not has_ordinals)
            )
            if table.order_by and not use_file_order:
                tables[table.name] = tables[table.name].withColumn(
                    ROW_ORDER, struct(*map(quote, table.order_by))
                )
        return tables

    def fingerprint(self, spark: SparkSession) -> str:
        """Hash the catalog configuration and file metadata for change detection."""
        file_stats = [
            (match.path, match.stamp())
            for table in self.tables
            for match in table.locations(spark, self.root)
        ]
        return hashlib.sha256(
            json.dumps([asdict(self), file_stats]).encode()
        ).hexdigest()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the named table under ``root``, casting columns by naming convention."""
    return Catalog.at(root, name).read(spark)[name]


def _parse_yaml(text: str) -> dict:
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "YAML configuration needs PyYAML; a .json file works without it"
        ) from error
    return yaml.safe_load(text)
