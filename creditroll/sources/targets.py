"""Output targets for result tables: a Parquet directory, a Spark database or a SQL database."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.runtime.scratch import resolve_output_dir
from creditroll.runtime.session import run_concurrently
from creditroll.schema import TABLES
from creditroll.sources import jdbc

JDBC_SETTINGS = "spark.creditroll.jdbc."

# Rows per insert batch, rows per fetch, and maximum concurrent connections per table.
_JDBC_DEFAULTS = {"batchsize": "10000", "fetchsize": "10000", "numPartitions": "8"}
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Target(ABC):
    """A storage backend that reads and writes tables by name."""

    spark: SparkSession

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table."""

    @abstractmethod
    def write(self, name: str, df: DataFrame, mode: str) -> None:
        """Write a table using the given Spark save mode."""

    def read_like(self, name: str, reference_df: DataFrame) -> DataFrame:
        """Read a table with the schema of `reference_df`, so some targets can skip inference."""
        return self.read(name)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        self.write(name, df, "overwrite")
        return self.read_like(name, df)

    def create_catalog(self) -> None:
        """Create any missing catalogue tables."""
        for name, spec in TABLES.items():
            columns = (
                F.lit(None).cast(dtype).alias(column)
                for column, dtype in spec.columns.items()
            )
            self.write(name, self.spark.range(0).select(*columns), "ignore")

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to existing tables, in the given order."""
        for name, df in tables.items():
            self.write(name, df, "append")


@dataclass(frozen=True)
class ParquetTarget(Target):
    """One Parquet directory per table."""

    path: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def read_like(self, name: str, reference_df: DataFrame) -> DataFrame:
        return self.spark.read.schema(reference_df.schema).parquet(
            f"{self.path}/{name}"
        )

    def write(self, name: str, df: DataFrame, mode: str) -> None:
        df.write.parquet(f"{self.path}/{name}", mode=mode)


@dataclass(frozen=True)
class SparkDatabase(Target):
    """Tables in a database of the Spark session catalog."""

    database: str

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def write(self, name: str, df: DataFrame, mode: str) -> None:
        df.write.saveAsTable(f"{self.database}.{name}", mode=mode)


@dataclass(frozen=True)
class SqlDatabase(Target):
    """Tables accessed over JDBC. `options` holds Spark JDBC options and must include `url`."""

    options: dict[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "SqlDatabase":
        options = {
            key.removeprefix(JDBC_SETTINGS): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_SETTINGS)
        }
        if "url" not in options:
            raise ValueError(f"Set {JDBC_SETTINGS}url to use a SQL database")
        return cls(spark, _JDBC_DEFAULTS | options)

    @classmethod
    def from_settings_or_embedded(
        cls, spark: SparkSession, db_dir: str | None
    ) -> "SqlDatabase":
        """Use the configured JDBC URL, falling back to an embedded Derby database in `db_dir`."""
        if spark.conf.get(f"{JDBC_SETTINGS}url", None):
            return cls.from_settings(spark)
        db_uri = urlparse(resolve_output_dir(spark, db_dir))
        if not spark._jsc.sc().isLocal() or db_uri.scheme not in ("", "file"):
            raise ValueError(
                f"Executors cannot reach an embedded database: set {JDBC_SETTINGS}url"
            )
        # By default, Derby writes a log file to the working directory.
        null_stream = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", null_stream
        )
        url = f"jdbc:derby:{db_uri.path}/database;create=true"
        # Disable predicate pushdown: Derby cannot compare the CLOB columns Spark uses for strings.
        return cls(spark, _JDBC_DEFAULTS | {"url": url, "pushDownPredicate": "false"})

    def read(self, name: str) -> DataFrame:
        """Read a table over parallel connections, partitioned on its first id column, if any."""
        df = self._load(dbtable=name)
        id_column = next(
            (column for column in df.columns if column.endswith("_id")), None
        )
        if id_column is None:
            return df
        quote = "`" if self._is_one_of("mysql", "mariadb") else '"'
        quoted_id = f"{quote}{id_column}{quote}"
        bounds_query = f"SELECT min({quoted_id}) AS lowest, max({quoted_id}) AS highest FROM {name}"
        min_id, max_id = (
            bound or 0 for bound in self._load(query=bounds_query).first()
        )
        return self._load(
            dbtable=name,
            partitionColumn=id_column,
            lowerBound=min_id,
            upperBound=max_id,
        )

    def write(self, name: str, df: DataFrame, mode: str) -> None:
        """Write a table, serialising arrays as JSON for databases other than PostgreSQL."""
        if not self._is_one_of("postgresql"):
            array_columns = [
                column for column, dtype in df.dtypes if dtype.startswith("array")
            ]
            df = df.withColumns({column: F.to_json(column) for column in array_columns})
        df.write.save(format="jdbc", mode=mode, dbtable=name, **self.options)

    def create_catalog(self) -> None:
        """Create any missing catalogue tables with their key and NOT NULL constraints."""
        with closing(jdbc.Connection(self.spark, self.options)) as connection:
            for name in TABLES:
                if not connection.has_table(name):
                    connection.create_table(name)

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write staging tables from the executors, then append them in a single transaction."""
        staging = {name: f"staging_{uuid4().hex}" for name in tables}
        with closing(jdbc.Connection(self.spark, self.options)) as connection:
            try:
                tasks = (
                    partial(self._stage, name, tables[name], staging[name])
                    for name in tables
                )
                columns_by_table = dict(
                    zip(tables, run_concurrently(self.spark, *tasks))
                )
                with connection.transaction():
                    for name in tables:
                        connection.copy_rows(
                            staging[name], name, columns_by_table[name]
                        )
            finally:
                for staging_table in filter(connection.has_table, staging.values()):
                    connection.execute(f"DROP TABLE {staging_table}")

    def _stage(self, name: str, df: DataFrame, staging_table: str) -> list[str]:
        """Write `df` to a staging table and return the staged column names.

        A task retried after its commit inserts duplicates, so a row count mismatch triggers a
        rewrite of the table.
        """
        if jdbc.KEY_DIGEST in self._load(dbtable=name).columns:
            df = df.withColumn(jdbc.KEY_DIGEST, jdbc.compute_key_digest(name))
        count_query = f"SELECT count(*) AS staged FROM {staging_table}"
        for _ in range(_STAGING_ATTEMPTS):
            self.write(staging_table, df, "overwrite")
            if self._load(query=count_query).first()[0] == df.count():
                return df.columns
        raise RuntimeError(f"The rows for {name} could not be staged exactly once")

    def _load(self, **read_options: str | int) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self.options, **read_options)

    def _is_one_of(self, *dialects: str) -> bool:
        return self.options["url"].split(":")[1] in dialects


def open_parquet_target(spark: SparkSession, output_dir: str | None) -> ParquetTarget:
    return ParquetTarget(spark, resolve_output_dir(spark, output_dir))


def open_target(spark: SparkSession, target: str | None) -> Target:
    """Resolve `jdbc` (the configured database), `table:DATABASE` or a directory to a target."""
    if target == "jdbc":
        return SqlDatabase.from_settings(spark)
    if str(target).startswith("table:"):
        return SparkDatabase(spark, target.removeprefix("table:"))
    return open_parquet_target(spark, target)
