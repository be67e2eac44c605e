"""Spark catalog tables as load targets.

Tables live in one catalog database (a *namespace*), so a job's hooks can
address them by bare name.  Writes come in three kinds:

* **append** adds files through Spark's commit protocol, matching columns by
  name.  A table may declare a generated key column (table property
  ``tideload.generated_key``); rows that do not bring one get fresh keys above
  the current maximum.
* **rewrite** (slice replacement, upsert) writes the whole new content to a
  fresh folder and then points the table at it with ``ALTER TABLE ... SET
  LOCATION``: one catalog update is the commit, and a failed write leaves the
  table as it was.
* **partition overwrite** replaces only the partitions present in the new rows.

Tables created here with partitions, or as versioned, change by one catalog
update whatever the kind of write (:mod:`tideload.sinks.versions`).  Partitioned
tables created elsewhere are overwritten by Spark's own commit, one partition
after another.
"""

from __future__ import annotations

import contextlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideload.files import remove_own
from tideload.operators.keys import next_key_start, with_new_keys
from tideload.sinks.versions import VersionedTable

GENERATED_KEY_PROPERTY = "tideload.generated_key"


class SchemaMismatch(ValueError):
    """Rows cannot be written to a table: a column is missing from it."""


class LakeCatalog:
    """Catalog tables of one namespace (a Spark database).

    ``retain_hours`` is how long a replaced version of a table stays for the readers that planned against it.
    """

    def __init__(self, spark: SparkSession, database: str, retain_hours: float = 24):
        self.spark = spark
        self.database = database
        self.retain_hours = retain_hours
        self._current: dict[str, str] = {}
        self._replaced: list[tuple[float, Callable[[], object]]] = []

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database}`.`{name}`")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    @contextlib.contextmanager
    def using(self):
        """Run SQL with this namespace as the current database (one job per session at a time)."""
        previous = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            yield self
        finally:
            self.spark.catalog.setCurrentDatabase(previous)

    def sql(self, statement: str) -> DataFrame:
        with self.using():
            return self.spark.sql(statement)

    def location(self) -> str:
        row = self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.database}`").filter(
            F.col("info_name") == "Location"
        ).collect()
        return row[0].info_value.rstrip("/")

    def table_location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").filter(
            F.col("col_name") == "Location"
        ).collect()
        return rows[0].data_type

    def properties(self, name: str) -> dict[str, str]:
        return {p.key: p.value for p in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}

    def generated_key(self, name: str) -> str | None:
        return self.properties(name).get(GENERATED_KEY_PROPERTY)

    def versioned(self, name: str) -> VersionedTable | None:
        """The table as one whose changes are single commits, if it was created so."""
        table = VersionedTable(self, name)
        return table if table.version else None

    def create(
        self,
        name: str,
        rows: DataFrame,
        generated_key: str | None = None,
        partition_by: list[str] | None = None,
        versioned: bool = False,
    ) -> None:
        """Create the table from ``rows`` (schema and content); a partitioned one is versioned."""
        if partition_by or versioned:
            properties = {GENERATED_KEY_PROPERTY: generated_key} if generated_key else {}
            VersionedTable(self, name).create(rows, partition_by or [], properties)
            return
        rows.write.format("parquet").mode("errorifexists").saveAsTable(self.qualified(name))
        if generated_key:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('{GENERATED_KEY_PROPERTY}' = '{generated_key}')"
            )

    def create_empty(self, name: str, schema: T.StructType, generated_key: str | None = None) -> None:
        self.create(name, self.spark.createDataFrame([], schema), generated_key)

    def align(self, name: str, rows: DataFrame, fill_keys: bool = True) -> DataFrame:
        """Shape ``rows`` like the table: columns by name (case-insensitive), cast to its types.

        Table columns the rows lack become NULL, except a generated key, which
        gets fresh values.  A row column the table lacks is an error.
        """
        target = self.read(name)
        by_lower = {c.lower(): c for c in rows.columns}
        table_cols = {c.lower() for c in target.columns}
        extra = [c for c in rows.columns if c.lower() not in table_cols]
        if extra:
            raise SchemaMismatch(f"table {name} has no column(s) {extra}")
        key = self.generated_key(name)
        cols = []
        for f in target.schema.fields:
            src = by_lower.get(f.name.lower())
            if src is not None:
                cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        out = rows.select(*cols)
        if fill_keys and key and key.lower() not in by_lower:
            out = with_new_keys(out, key, next_key_start(target, key)).select(*target.columns)
        return out

    def append(self, name: str, rows: DataFrame, step: tuple[str, int] | None = None, files: str | None = None) -> None:
        """Append rows (creating the table from them when it does not exist).

        A versioned table keeps ``step``, the loading step's id and row count, with them.  If they lie ready
        in the folder ``files`` below the table's root, it takes these files over (:meth:`VersionedTable.takes_files`).
        """
        if not self.exists(name):
            self.create(name, rows)
            return
        if table := self.versioned(name):
            if files:
                table.add_files(files)
            else:
                table.change(self.align(name, rows), step=step)
            return
        self.align(name, rows).write.insertInto(self.qualified(name))

    def rewrite(self, name: str, content: DataFrame, step: tuple[str, int] | None = None) -> None:
        """Replace the table's content.

        An unpartitioned table gets a new version folder and is repointed to it:
        one catalog update is the commit.  A partitioned table keeps its
        partition layout: the new content is staged, the partitions it has are
        overwritten, and partitions it no longer has are dropped.
        """
        if table := self.versioned(name):
            table.change(content.select(*self.read(name).columns), "all", step)
            return
        parts = self.partition_columns(name)
        if parts:
            self._rewrite_partitioned(name, content, parts)
            return
        new_location = f"{self.location()}/{name}__v{uuid.uuid4().hex[:12]}"
        content.write.mode("errorifexists").parquet(new_location)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{new_location}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        self._retire_versions(name, new_location)

    def _retire_versions(self, name: str, new_location: str) -> None:
        """Delete version folders that this catalog wrote and replaced more than ``retain_hours`` ago.

        Folders written by other runs are never touched.
        """
        if name in self._current:
            old = self._current[name]
            self.retire(lambda: remove_own(self.spark, old))
        self._current[name] = new_location

    def retire(self, remove: Callable[[], object]) -> None:
        """Call ``remove`` once what it removes has been out of use for ``retain_hours``."""
        now = time.monotonic()
        self._replaced.append((now, remove))
        while self._replaced and now - self._replaced[0][0] > 3600 * self.retain_hours:
            self._replaced.pop(0)[1]()

    def _rewrite_partitioned(self, name: str, content: DataFrame, parts: list[str]) -> None:
        staged_path = f"{self.location()}/_rewrite_{uuid.uuid4().hex[:12]}"
        content.select(*self.read(name).columns).write.parquet(staged_path)
        staged = self.spark.read.parquet(staged_path)
        before = {tuple(r) for r in self.read(name).select(*parts).distinct().collect()}
        present = {tuple(r) for r in staged.select(*parts).distinct().collect()}
        self.overwrite_partitions(name, staged, aligned=True)
        self.drop_partitions(name, [dict(zip(parts, v)) for v in before - present])
        remove_own(self.spark, staged_path)

    def partition_columns(self, name: str) -> list[str]:
        if table := self.versioned(name):
            return table.partition_columns
        described = [r.col_name for r in self.spark.sql(f"DESCRIBE TABLE {self.qualified(name)}").collect()]
        # The partition columns stand again at the end, below a title and a heading.
        title = "# Partition Information"
        return described[described.index(title) + 2:] if title in described else []

    def drop_partitions(self, name: str, values: list[dict]) -> None:
        for spec in values:
            parts = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in spec.items())
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION ({parts})")

    def overwrite_partitions(self, name: str, rows: DataFrame, aligned: bool = False, emptied: list[dict] | None = None,
                             step: tuple[str, int] | None = None) -> None:
        """Replace exactly the partitions present in ``rows``; other partitions keep their files.

        Partitions in ``emptied`` go too, unless ``rows`` hold them.
        """
        aligned = rows.select(*self.read(name).columns) if aligned else self.align(name, rows)
        if table := self.versioned(name):
            table.change(aligned, emptied or "same", step)
            return
        conf = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(conf)
        self.spark.conf.set(conf, "dynamic")
        try:
            aligned.write.insertInto(self.qualified(name), overwrite=True)
        finally:
            self.spark.conf.set(conf, previous)
        if emptied:
            parts = list(emptied[0])
            present = {tuple(r) for r in self.read(name).select(*parts).distinct().collect()}
            self.drop_partitions(name, [spec for spec in emptied if tuple(spec.values()) not in present])


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return f"'{value.isoformat()}'"
    return f"'{text}'"
