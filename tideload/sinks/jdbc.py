"""JDBC tables as load targets, written through a Spark-written staging table.

Spark writes the rows to a fresh staging table in parallel (``numPartitions``
caps the connections, ``batchsize`` the rows per round trip).  The target
then changes in one database transaction that reads the staging table —
``INSERT ... SELECT`` for an append, ``DELETE`` plus ``INSERT`` for a slice
replacement, ``MERGE`` (PostgreSQL and Oracle families) or ``UPDATE`` plus
``INSERT`` (others) for an upsert — so a failure at any
point leaves the target as it was.  Slice values are bound as statement
parameters, never spliced into SQL text.  Statements run on the driver over
``java.sql.DriverManager`` (classic PySpark).
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideload.functions.dates import parse_date_text
from tideload.operators.mapping import Field
from tideload.operators.slices import FORMAT_PARAMETER, SliceError
from tideload.plans.profiles import Profile


class JdbcConnection:
    """One driver-side connection for DDL, hooks and the commit transaction."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        jvm = spark._jvm
        props = jvm.java.util.Properties()
        for k in ("user", "password"):
            if options.get(k) is not None:
                props.setProperty(k, options[k])
        if options.get("driver"):
            jvm.java.lang.Class.forName(options["driver"])
        self.conn = jvm.java.sql.DriverManager.getConnection(options["url"], props)

    def _bind(self, stmt, params: Sequence) -> None:
        jvm = self.spark._jvm
        for i, v in enumerate(params, start=1):
            if v is None:
                stmt.setNull(i, jvm.java.sql.Types.NULL)
            elif isinstance(v, bool):
                stmt.setBoolean(i, v)
            elif isinstance(v, int):
                stmt.setBigDecimal(i, jvm.java.math.BigDecimal(str(v)))
            elif isinstance(v, float):
                stmt.setDouble(i, v)
            elif isinstance(v, dt.datetime):
                moment = jvm.java.time.Instant.ofEpochSecond(int(v.timestamp()), v.microsecond * 1000)
                stmt.setTimestamp(i, getattr(jvm.java.sql.Timestamp, "from")(moment))
            elif isinstance(v, dt.date):
                stmt.setDate(i, jvm.java.sql.Date.valueOf(v.isoformat()))
            else:
                stmt.setString(i, str(v))

    def execute(self, sql: str, params: Sequence = ()) -> int:
        stmt = self.conn.prepareStatement(sql)
        try:
            self._bind(stmt, params)
            stmt.execute()
            return stmt.getUpdateCount()
        finally:
            stmt.close()

    def transaction(self, statements: Sequence[tuple[str, Sequence]]) -> None:
        """Run statements as one transaction: all commit or none."""
        auto = self.conn.getAutoCommit()
        self.conn.setAutoCommit(False)
        try:
            for sql, params in statements:
                self.execute(sql, params)
            self.conn.commit()
        except Exception:
            if not self.conn.isClosed():
                self.conn.rollback()
            raise
        finally:
            if not self.conn.isClosed():
                self.conn.setAutoCommit(auto)

    def close(self) -> None:
        self.conn.close()


#: java.sql.Types of text columns that declare a width.
_SIZED_TEXT = {1: "CHAR", 12: "VARCHAR"}
_MISSING_TABLE = ("42S02", "42P01", "42X05", "42000", "42Y07")


def _sql_state(error: BaseException) -> str | None:
    """SQLSTATE of the database error behind a failed call, if there is one."""
    cause = getattr(error, "java_exception", None)
    while cause is not None:
        if hasattr(cause, "getSQLState") and "SQL" in cause.getClass().getName():
            return cause.getSQLState()
        cause = cause.getCause()
    return None


def upsert_statements(family: str, table: str, stage: str, names: list[str], keys: list[str], value) -> list[str]:
    """The SQL that merges a staging table into ``table``; ``value(name)`` reads a staged column."""
    values = [n for n in names if n.lower() not in {k.lower() for k in keys}]
    cols, rows = ", ".join(names), ", ".join(value(n) for n in names)
    on = " AND ".join(f"s.{k} = t.{k}" for k in keys)
    if family == "mysql":
        changes = ", ".join(f"{n} = VALUES({n})" for n in values or keys)
        return [f"INSERT INTO {table} ({cols}) SELECT {rows} FROM {stage} s ON DUPLICATE KEY UPDATE {changes}"]
    if family in ("postgresql", "oracle"):
        update = f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{n} = {value(n)}' for n in values)} " if values else ""
        return [f"MERGE INTO {table} t USING {stage} s ON ({on}) {update}"
                f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({rows})"]
    match = " AND ".join(f"s.{k} = {table}.{k}" for k in keys)
    sets = ", ".join(f"{n} = (SELECT {value(n)} FROM {stage} s WHERE {match})" for n in values)
    update = [f"UPDATE {table} SET {sets} WHERE EXISTS (SELECT 1 FROM {stage} s WHERE {match})"] if values else []
    return [*update, f"INSERT INTO {table} ({cols}) SELECT {rows} FROM {stage} s "
                     f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {on})"]


class JdbcTarget:
    """Tables of one JDBC database as a step's target."""

    def __init__(
        self,
        spark: SparkSession,
        profile: Profile,
        work_dir: str | None = None,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.profile = profile
        self.options = profile.jdbc_options()
        self.write_options = {"batchsize": "10000", **(write_options or {})}
        self._conn = None

    @property
    def conn(self) -> JdbcConnection:
        if self._conn is None:
            self._conn = JdbcConnection(self.spark, self.options)
        return self._conn

    def execute(self, statement: str, params: Sequence = ()) -> None:
        self.conn.execute(statement, params)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.options).option("dbtable", table).load()

    def schema(self, table: str) -> T.StructType | None:
        try:
            return self.spark.read.format("jdbc").options(**self.options).option(
                "dbtable", f"(SELECT * FROM {table} WHERE 1 = 0) s"
            ).load().schema
        except Exception as error:
            if _sql_state(error) in _MISSING_TABLE:
                return None
            raise

    def text_widths(self, table: str) -> dict[str, tuple[str, int]]:
        """Declared type and width of the table's text columns that have one."""
        statement = self.conn.conn.prepareStatement(f"SELECT * FROM {table} WHERE 1 = 0")
        try:
            meta = statement.getMetaData()
            return {
                meta.getColumnName(i): (_SIZED_TEXT[meta.getColumnType(i)], meta.getPrecision(i))
                for i in range(1, meta.getColumnCount() + 1) if meta.getColumnType(i) in _SIZED_TEXT
            }
        finally:
            statement.close()

    def _align(self, table: str, rows: DataFrame, schema: T.StructType) -> tuple[DataFrame, list[str]]:
        """Rows cast to the target's column types by name; returns them and the target columns written."""
        by_lower = {c.lower(): c for c in rows.columns}
        target_cols = {f.name.lower(): f for f in schema.fields}
        extra = [c for c in rows.columns if c.lower() not in target_cols]
        if extra:
            raise ValueError(f"table {table} has no column(s) {extra}")
        cols, names = [], []
        for f in schema.fields:
            src = by_lower.get(f.name.lower())
            if src is not None:
                cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
                names.append(f.name)
        return rows.select(*cols), names

    def _stage(self, rows: DataFrame, stage: str) -> None:
        rows.write.format("jdbc").options(**self.options).options(**self.write_options).option(
            "dbtable", stage
        ).mode("errorifexists").save()

    def _staged_value(self, table: str):
        """How a commit reads a staged column.

        Databases of the known families turn staged text into the column's type and refuse what
        does not fit.  Others need a cast, which may cut text: :meth:`_check_widths` comes first.
        """
        widths = {} if self.profile.family in ("mysql", "postgresql", "oracle") else self.text_widths(table)

        def value(name: str) -> str:
            if name not in widths:
                return f"s.{name}"
            kind, width = widths[name]
            return f"CAST(s.{name} AS {kind}({width}))"

        value.widths = widths
        return value

    def _check_widths(self, rows: DataFrame, table: str, widths: dict[str, tuple[str, int]]) -> None:
        sized = [n for n in rows.columns if n in widths]
        if not sized:
            return
        longest = rows.agg(*[F.max(F.length(F.col(f"`{n}`").cast("string"))).alias(n) for n in sized]).first()
        long = [n for n in sized if (longest[n] or 0) > widths[n][1]]
        if long:
            raise ValueError(f"table {table}: text is longer than column(s) {long} can hold")

    def _commit_from_stage(self, rows: DataFrame, table: str, statements, index_keys: list[str] | None = None) -> None:
        schema = self.schema(table)
        if schema is None:
            raise ValueError(f"target table {table} does not exist")
        aligned, names = self._align(table, rows, schema)
        value = self._staged_value(table)
        self._check_widths(aligned, table, value.widths)
        stage = f"STG_{uuid.uuid4().hex[:16].upper()}"
        try:
            self._stage(aligned, stage)
            text = {f.name.lower() for f in schema.fields if isinstance(f.dataType, T.StringType)}
            if index_keys and not text & {k.lower() for k in index_keys}:
                self.conn.execute(f"CREATE INDEX {stage}_K ON {stage} ({', '.join(index_keys)})")
            self.conn.transaction(statements(stage, names, value))
        finally:
            if self.conn.conn.isClosed():
                self._conn = None
            if self.schema(stage) is not None:
                self.conn.execute(f"DROP TABLE {stage}")

    def append(self, table: str, rows: DataFrame) -> None:
        """Append by name through a staging table; a missing table is created by the write itself."""
        if self.schema(table) is None:
            rows.write.format("jdbc").options(**self.options).options(**self.write_options).option(
                "dbtable", table
            ).mode("append").save()
            return

        def statements(stage, names, value):
            cols = ", ".join(names)
            return [(f"INSERT INTO {table} ({cols}) SELECT {', '.join(value(n) for n in names)} FROM {stage} s", ())]

        self._commit_from_stage(rows, table, statements)

    def prepare_slice(self, table: str, fields: list[Field], parameters: Mapping[str, str]) -> tuple[str, list]:
        """``WHERE`` text with placeholders, and the typed values to bind."""
        conds, params = [], []
        for f in fields:
            if not f.is_pk or f.target not in parameters:
                continue
            value = parameters[f.target]
            if f.type == "TEXT":
                params.append(value)
            elif f.type == "INTEGER":
                params.append(int(value))
            elif f.type == "NUMERIC":
                params.append(float(value))
            elif f.type == "DATE":
                if FORMAT_PARAMETER not in parameters:
                    raise SliceError(f"DATE slice on {f.target!r} needs a '{FORMAT_PARAMETER}' parameter")
                params.append(parse_date_text(value, parameters[FORMAT_PARAMETER]))
            else:
                raise SliceError(f"field {f.target!r} declares unknown type {f.type!r}")
            conds.append(f"{f.target} = ?")
        if not conds:
            raise SliceError("no slice conditions: no key field has a parameter")
        return " AND ".join(conds), params

    def replace_slice(self, table: str, slice_: tuple[str, list], rows: DataFrame) -> None:
        where, params = slice_

        def statements(stage, names, value):
            cols = ", ".join(names)
            return [
                (f"DELETE FROM {table} WHERE {where}", params),
                (f"INSERT INTO {table} ({cols}) SELECT {', '.join(value(n) for n in names)} FROM {stage} s", ()),
            ]

        self._commit_from_stage(rows, table, statements)

    def upsert(self, table: str, winners: DataFrame, keys: list[str]) -> None:
        schema = self.schema(table)
        target_cols = {f.name.lower() for f in schema.fields} if schema else set()
        winners = winners.select(*[c for c in winners.columns if c.lower() in target_cols])

        def statements(stage, names, value):
            return [(q, ()) for q in upsert_statements(self.profile.family, table, stage, names, keys, value)]

        self._commit_from_stage(winners, table, statements, index_keys=keys)

    def close(self) -> None:
        if self._conn is not None:
            try:
                self._conn.close()
            finally:
                self._conn = None

    def reject(self, table: str, rows: DataFrame) -> None:
        """Keep rows an upsert cannot apply (NULL keys) in a table beside the target."""
        if not rows.isEmpty():
            rows.write.format("jdbc").options(**self.options).options(**self.write_options).option(
                "dbtable", f"{table}_rejected_keys"
            ).mode("append").save()
