"""Versions of a lake table that change by one catalog update, however many partitions a load touches.

A version is a catalog table without files of its own: each of its partitions points to the folder
one load wrote for it.  A view under the table's name selects from the current version.  A load writes
its files to a new folder, lists the next version (folders kept and folders added) and replaces the
view.  Whatever fails before that leaves readers with the old version, whole.

The view also names the last step that changed the table, in the same update as its data.  So a loader
that died before it recorded the step finds out that the step is done.

Files that lie ready are not listed anew: a load adds their folder to the current version, as a partition that
names the step.  So loading many batches takes time in proportion to their number.

SQL statements can read such a table by its name; only load steps write to it.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import cached_property
from typing import TYPE_CHECKING
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import types as T

if TYPE_CHECKING:
    from tideload.sinks.lake import LakeCatalog

VERSION_PROPERTY = "tideload.version"
STEP_PROPERTY = "tideload.last_step"
ROWS_PROPERTY = "tideload.last_rows"
#: The partition column that tells the folders of several loads of one partition apart.
LOAD_COLUMN = "load_folder"
_NULL = "__HIVE_DEFAULT_PARTITION__"


def text_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ready_folder(step_id: str, rows: int) -> str:
    """Name of the folder with the files of a step; it tells the step and its source rows."""
    return f"{hashlib.sha256(step_id.encode()).hexdigest()[:24]}-{rows}"


def _partition(spec: str) -> str:
    """``PARTITION (...)`` for a folder path such as ``day=2026-03-01/load_folder=ab12``."""
    values = [part.split("=", 1) for part in spec.split("/")]
    return "PARTITION (" + ", ".join(
        f"`{unquote(name)}` = " + ("NULL" if value == _NULL else text_literal(unquote(value))) for name, value in values) + ")"


def _values(spec: str) -> tuple:
    """The partition values in a folder path, that of the load aside."""
    values = [part.split("=", 1)[1] for part in spec.split("/")[:-1]]
    return tuple(None if v == _NULL else unquote(v) for v in values)


class VersionedTable:
    """One table of a lake, by its current version."""

    def __init__(self, lake: LakeCatalog, name: str):
        self.lake, self.name = lake, name
        self.properties = lake.properties(name) if lake.exists(name) else {}
        self.version = self.properties.get(VERSION_PROPERTY)

    @property
    def partition_columns(self) -> list[str]:
        columns = self.lake.spark.catalog.listColumns(f"{self.lake.database}.{self.version}")
        return [c.name for c in columns if c.isPartition and c.name != LOAD_COLUMN]

    def _folders(self) -> list[str]:
        """The current version's partitions, as paths that end with their load's folder."""
        return [r[0] for r in self.lake.spark.sql(f"SHOW PARTITIONS {self.lake.qualified(self.version)}").collect()]

    @cached_property
    def root(self) -> str:
        """The folder with the table's files."""
        return f"{self.lake.location()}/{self.name}__data"

    def _write(self, rows: DataFrame, parts: list[str]) -> list[str]:
        """Write the rows to a folder of their own; returns its partitions."""
        load = uuid.uuid4().hex[:12]
        folder = f"{self.root}/{load}"
        writer = rows.write.partitionBy(*parts) if parts else rows.write
        writer.parquet(folder)
        files = self.lake.spark.read.schema(rows.schema).parquet(folder).inputFiles()
        inner = {"/".join(f.split("/")[-1 - len(parts):-1]) for f in files}
        # Paths of files are encoded once more than folder names are.
        return sorted(f"{unquote(spec)}/{LOAD_COLUMN}={load}".lstrip("/") for spec in inner)

    def _location(self, spec: str) -> str:
        *inner, load = spec.split("/")
        return "/".join([self.root, unquote(load.split("=", 1)[1]), *inner])

    def _commit(self, schema: T.StructType, parts: list[str], folders: list[str], properties: dict[str, str]) -> None:
        sql, version = self.lake.spark.sql, f"{self.name}__v{uuid.uuid4().hex[:12]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        by = ", ".join(f"`{p}`" for p in [*parts, LOAD_COLUMN])
        sql(f"CREATE TABLE {self.lake.qualified(version)} ({columns}, `{LOAD_COLUMN}` STRING) USING parquet "
            f"PARTITIONED BY ({by}) LOCATION {text_literal(f'{self.root}/{version}')}")
        for at in range(0, len(folders), 500):
            added = " ".join(f"{_partition(s)} LOCATION {text_literal(self._location(s))}" for s in folders[at:at + 500])
            sql(f"ALTER TABLE {self.lake.qualified(version)} ADD {added}")
        held = {**self.properties, VERSION_PROPERTY: version, **properties}
        listed = ", ".join(f"{text_literal(k)} = {text_literal(v)}" for k, v in held.items() if k.startswith("tideload."))
        sql(f"CREATE OR REPLACE VIEW {self.lake.qualified(self.name)} TBLPROPERTIES ({listed}) AS "
            f"SELECT {', '.join(f'`{f.name}`' for f in schema.fields)} FROM {self.lake.qualified(version)}")
        if self.version:
            old = self.lake.qualified(self.version)
            self.lake.retire(lambda: sql(f"DROP TABLE IF EXISTS {old}"))
        self.version, self.properties = version, held

    def create(self, rows: DataFrame, parts: list[str], properties: dict[str, str]) -> None:
        self._commit(rows.schema, parts, self._write(rows, parts), properties)

    def change(self, rows: DataFrame, replaced: list[dict] | str = (), step: tuple[str, int] | None = None) -> None:
        """Add rows in one commit and take out others: no partitions (an append), all, those the rows hold
        (``"same"``), or the listed ones with those.

        ``rows`` have the table's columns and types.  ``step`` is the loading step's id and its source rows.
        """
        parts, schema = self.partition_columns, self.lake.read(self.name).schema
        added = self._write(rows, parts)
        kept = [] if replaced == "all" else self._folders()
        if kept and replaced:
            gone = {_values(s) for s in added}
            if replaced != "same":
                gone |= {tuple(None if spec[p] in (None, "") else str(spec[p]) for p in parts) for spec in replaced}
            kept = [s for s in kept if _values(s) not in gone]
        self._commit(schema, parts, kept + added, {} if step is None else {STEP_PROPERTY: step[0], ROWS_PROPERTY: str(step[1])})

    def takes_files(self, schema: T.StructType) -> bool:
        """Whether files of these columns can be added as they are: the table has the same ones and no partitions."""
        own = self.lake.read(self.name).schema
        return [(f.name, f.dataType) for f in schema] == [(f.name, f.dataType) for f in own] and not self.partition_columns

    def add_files(self, folder: str) -> None:
        """Add the files of a :func:`ready_folder`, two levels below the table's root, in one catalog update."""
        load = text_literal("/".join(folder.split("/")[-2:]))
        self.lake.spark.sql(f"ALTER TABLE {self.lake.qualified(self.version)} ADD PARTITION (`{LOAD_COLUMN}` = {load}) "
                            f"LOCATION {text_literal(folder)}")

    def rows_of_step(self, step_id: str) -> int | None:
        """Source rows of a step if it was the last to change the table or added files that lay ready, else None."""
        if self.properties.get(STEP_PROPERTY) == step_id:
            return int(self.properties[ROWS_PROPERTY])
        name = ready_folder(step_id, 0)[:-1]
        return next((int(spec.rsplit("-", 1)[1]) for spec in self._folders() if name in spec), None)
