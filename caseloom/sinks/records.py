"""A versioned JSON manifest in which each commit adds an immutable, numbered file."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession

from caseloom.sources.files import Location


class Manifest:
    """Versioned metadata for the table, model or feature selection stored at a path.

    A job writes its data to new subdirectories and then commits a manifest that references them. If it
    fails before the commit, readers still see the previous version and its data. Concurrent writers
    to the same path are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self._seen = 0

    def version(self) -> int:
        """Return the latest version, or 0 if none. Once a version is cached, probe for newer ones instead of listing."""
        if not self._seen:
            latest_file = (self.root / "_versions/*.json").last_match()
            self._seen = (
                int(latest_file.name.removesuffix(".json")) if latest_file else 0
            )
        while self._file(self._seen + 1).exists():
            self._seen += 1
        return self._seen

    def latest(self) -> dict | None:
        """Return the latest committed content, or ``None`` if there are no commits."""
        version = self.version()
        return self.load(version) if version else None

    def load(self, version: int | None = None) -> dict:
        """Load a version, defaulting to the latest. Raise ``FileNotFoundError`` if there are no commits."""
        version = version or self.version()
        if not version:
            raise FileNotFoundError(f"nothing has been stored at {self.root.path}")
        return json.loads(self._file(version).read_text())

    def commit(self, content: dict) -> None:
        """Atomically commit ``content`` as the next version."""
        self._file(self.version() + 1).publish_text(json.dumps(content, indent=1))

    def new_folder(self) -> Location:
        """Return a unique data subdirectory. Manifests store only its name, so the root can be relocated."""
        return self.root / f"data-{uuid4().hex}"

    def _file(self, version: int) -> Location:
        return self.root / f"_versions/{version:010d}.json"
