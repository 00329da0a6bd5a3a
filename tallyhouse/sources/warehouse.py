"""Catalog tables and views, with one namespace per environment and layer."""

import re
import uuid
from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import TABLE_DESCRIPTIONS
from tallyhouse.session import CleanupCallback, scratch_folder, write_new_folder
from tallyhouse.sources.files import Folder

ENVIRONMENTS = ("dev", "prod")
STAGING = "staging"
INTERMEDIATE = "intermediate"
FINANCE = "finance"
QUALITY = "quality"

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Cleanup callbacks for the versions this process wrote, by table. Streams add one per micro-batch.
_VERSION_CLEANUPS: dict[str, list[CleanupCallback]] = defaultdict(list)


def schema_name(layer: str | None) -> str:
    """Return the trimmed, validated layer name, defaulting to staging."""
    return _identifier(STAGING if layer is None else layer.strip())


@dataclass(frozen=True)
class Warehouse:
    """A single warehouse environment.

    Each table is stored as Parquet in ``<root>/<env>/<layer>/<name>/<version>`` and registered in
    the session catalog as ``<prefix><env>_<layer>.<name>``. The catalog entry switches to a new
    version only after it is fully written, so a failed build leaves the table unchanged.
    """

    spark: SparkSession
    root: str
    env: str = "dev"
    prefix: str = ""
    temporary: bool = False

    def __post_init__(self) -> None:
        if self.env not in ENVIRONMENTS:
            raise ValueError(
                f"Unknown environment {self.env!r}; use one of {ENVIRONMENTS}"
            )
        _identifier(self.prefix + self.env)
        # Qualify the root, since the catalog resolves relative paths against its own directory.
        object.__setattr__(self, "root", Folder(self.spark, self.root).full_path())

    @classmethod
    def scratch(cls, spark: SparkSession, env: str = "dev") -> "Warehouse":
        """Create an empty warehouse whose paths and table names are isolated from real ones.

        Its tables are ``temporary``: their files are deleted when the application exits.
        """
        prefix = f"scratch_{uuid.uuid4().hex[:8]}_"
        return cls(
            spark, scratch_folder(spark, "warehouse"), env, prefix, temporary=True
        )

    def in_environment(self, env: str) -> "Warehouse":
        """Return a copy of this warehouse that targets ``env``."""
        return replace(self, env=env)

    def path(self, name: str, layer: str | None) -> str:
        """Return the folder that contains a table's versions."""
        return f"{self.root}/{self.env}/{schema_name(layer)}/{_identifier(name)}"

    def full_name(self, name: str, layer: str | None) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"{self._namespace(layer)}.{_identifier(name)}"

    def save(self, df: DataFrame, name: str, layer: str | None) -> DataFrame:
        """Save ``df``, replacing any table or view of that name, and return the saved table."""
        return self.register(
            self.write_version(df, name, layer), name, layer, df.schema
        )

    def write_version(
        self, df: DataFrame, name: str, layer: str | None, *partition_by: str
    ) -> str:
        """Write a table's next version without registering it, and return its folder.

        Only the two most recent versions written by this process are retained.
        """
        path = self.path(name, layer)
        next_version = 1 + max(
            (int(version[1:9]) for version in self._versions(path)), default=0
        )
        folder = f"{path}/v{next_version:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.option(_SUCCESS_MARKER_SETTING, True).partitionBy(
            *partition_by
        )
        cleanups = _VERSION_CLEANUPS[path]
        cleanups.append(write_new_folder(writer, folder, self.temporary))
        if len(cleanups) > 2:
            cleanups.pop(0)()
        return folder

    def unused_folders(self, name: str, layer: str | None) -> list[str]:
        """List superseded and incomplete versions, which are safe to delete while no job runs."""
        current = self._current(path := self.path(name, layer))
        return [
            folder for v in self._versions(path) if (folder := f"{path}/{v}") != current
        ]

    def save_view(self, query: str, name: str, layer: str | None) -> DataFrame:
        """Create a view from a query over stored tables, replacing any same-named table or view."""
        full_name = self._free_name(name, layer)
        self.spark.sql(f"CREATE VIEW {full_name} AS {query}")
        return self.spark.table(full_name)

    def register(
        self, path: str, name: str, layer: str | None, schema: StructType | None = None
    ) -> DataFrame:
        """Register an existing Parquet folder as an external table."""
        if schema is not None:
            Folder(self.spark, path).create()
        full_name = self._free_name(name, layer)
        catalog = self.spark.catalog
        return catalog.createTable(
            full_name, path, "parquet", schema, TABLE_DESCRIPTIONS.get(name)
        )

    def table(self, name: str, layer: str | None) -> DataFrame:
        """Read a table or view. Tables saved by an earlier session are registered on first use."""
        full_name = self.full_name(name, layer)
        if self.spark.catalog.tableExists(full_name):
            return self.spark.table(full_name)
        path = self.path(name, layer)
        if (current := self._current(path)) is None:
            raise FileNotFoundError(
                f"{full_name} has not been built; {path} holds no version"
            )
        return self.register(current, name, layer)

    def _versions(self, path: str) -> list[str]:
        return [
            name
            for name in Folder(self.spark, path).names()
            if re.match(r"v\d{8}-", name)
        ]

    def _current(self, path: str) -> str | None:
        version_paths = (
            f"{path}/{version}" for version in reversed(self._versions(path))
        )
        return next(
            (p for p in version_paths if Folder(self.spark, p).holds(_SUCCESS_MARKER)),
            None,
        )

    def _namespace(self, layer: str | None) -> str:
        return f"{self.prefix}{self.env}_{schema_name(layer)}"

    def _free_name(self, name: str, layer: str | None) -> str:
        """Create the namespace and drop any existing table or view. External table files remain."""
        location = f"{self.root}/{self.env}/{schema_name(layer)}"
        create_sql = (
            f"CREATE DATABASE IF NOT EXISTS {self._namespace(layer)} LOCATION :location"
        )
        self.spark.sql(create_sql, {"location": location})
        full_name = self.full_name(name, layer)
        if self.spark.catalog.tableExists(full_name):
            is_view = self.spark.catalog.getTable(full_name).tableType == "VIEW"
            self.spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {full_name}")
        return full_name


def _identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a valid name for a layer or table")
    return name
