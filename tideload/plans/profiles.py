"""Connection profiles and the write family their driver class implies.

A profile names a database connection (driver class, URL, user, password,
database).  The family follows from a case-sensitive substring of the driver
class and decides the default write mode of a step that does not name one.
The profile without a driver (``lake``) stands for Spark catalog tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Driver-class substrings, checked in this order, and the family each one means.
FAMILY_MARKERS = (("mysql", "mysql"), ("postgre", "postgresql"), ("oracle", "oracle"))
OTHER_FAMILY = "other"
# The PostgreSQL family replaces the job's slice by default; all others append.
DEFAULT_MODES = {"postgresql": "replace_slice"}
# Only the MySQL family writes to database.table.
QUALIFYING_FAMILIES = ("mysql",)


def family_of(driver_class: str | None) -> str:
    if driver_class is None:
        return OTHER_FAMILY
    for marker, family in FAMILY_MARKERS:
        if marker in driver_class:
            return family
    return OTHER_FAMILY


def family_col(driver_class: Column) -> Column:
    expr = F.lit(OTHER_FAMILY)
    for marker, family in reversed(FAMILY_MARKERS):
        expr = F.when(F.coalesce(driver_class.contains(marker), F.lit(False)), F.lit(family)).otherwise(expr)
    return expr


def default_mode_col(family: Column) -> Column:
    expr = F.lit("append")
    for fam, mode in DEFAULT_MODES.items():
        expr = F.when(family == fam, F.lit(mode)).otherwise(expr)
    return expr


def with_write_family(profiles: DataFrame) -> DataFrame:
    fam = family_col(F.col("driver_class"))
    return profiles.withColumn("family", fam).withColumn("default_mode", default_mode_col(fam)).withColumn(
        "qualify_with_database", fam.isin(*QUALIFYING_FAMILIES)
    )


@dataclass(frozen=True)
class Profile:
    """One connection profile.  ``driver_class`` None means Spark catalog tables."""

    name: str
    driver_class: str | None = None
    url: str | None = None
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    database_name: str | None = None
    family_override: str | None = None

    @property
    def is_lake(self) -> bool:
        return not self.driver_class

    @property
    def family(self) -> str:
        """The write family; a profile may state it when its driver class does not reveal it."""
        return self.family_override or family_of(self.driver_class)

    @property
    def default_mode(self) -> str:
        return DEFAULT_MODES.get(self.family, "append")

    def write_table(self, table: str) -> str:
        if self.family in QUALIFYING_FAMILIES and self.database_name:
            return f"{self.database_name}.{table}"
        return table

    def jdbc_options(self) -> dict[str, str]:
        opts = {"url": self.url or "", "driver": self.driver_class or ""}
        if self.username is not None:
            opts["user"] = self.username
        if self.password is not None:
            opts["password"] = self.password
        return opts


def profiles_from_table(profiles: DataFrame) -> dict[str, Profile]:
    """Profiles keyed by exact name.  The table is configuration (a handful of rows)."""
    cols = ["profile_name", "driver_class", "url", "username", "password", "database_name"]
    out = {}
    for r in profiles.select(*cols).collect():
        out[r.profile_name] = Profile(r.profile_name, r.driver_class, r.url, r.username, r.password, r.database_name)
    return out
