"""Operations that Spark's JDBC source does not support: DDL with key constraints, and transactions.

This connection only issues statements. Rows are transferred between the executors and the database.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from creditroll.schema import TABLES

# Database collations may pad or case-fold strings, and index entries have a length limit. Unique
# constraints on string keys are therefore declared on this column, a hash of the exact values.
KEY_DIGEST = "key_digest"

_DIGEST_TYPE = "CHAR(64)"
# The other foreign keys are not enforced because the rows they reference may no longer exist.
_FOREIGN_KEYS = {"titles": ["content_id"]}


def compute_key_digest(name: str) -> Column:
    return F.sha2(
        F.expr(
            f"to_json(array({', '.join(map(_cast_to_string_sql, TABLES[name].key))}))"
        ),
        256,
    )


class Connection:
    """An open JDBC connection that uses Spark's dialect for its URL."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self._jvm = spark._jvm
        self._options = dict(options)
        self._source = self._jvm.org.apache.spark.sql.execution.datasources.jdbc
        self._dialect = self._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            options["url"]
        )
        self._link = self._dialect.createConnectionFactory(
            self._for_table("unused")
        ).apply(-1)

    def close(self) -> None:
        self._link.close()

    def execute(self, sql: str) -> None:
        with closing(self._link.createStatement()) as statement:
            statement.executeUpdate(sql)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._link.setAutoCommit(False)
        try:
            yield
            self._link.commit()
        except BaseException:
            self._link.rollback()
            raise
        finally:
            self._link.setAutoCommit(True)

    def has_table(self, name: str) -> bool:
        return self._source.JdbcUtils.tableExists(self._link, self._for_table(name))

    def create_table(self, name: str) -> None:
        """Create a catalogue table with the constraints declared in `TABLES`."""
        spec = TABLES[name]
        definitions = [
            f"{self._quoted(column)} {self._type(dtype)}"
            + " NOT NULL" * (column in spec.required)
            for column, dtype in spec.columns.items()
        ]
        if spec.id_column:
            definitions.append(
                f"{self._quoted(KEY_DIGEST)} {_DIGEST_TYPE} NOT NULL UNIQUE"
            )
        primary_key = [spec.id_column] if spec.id_column else spec.key
        definitions.append(f"PRIMARY KEY ({self._quoted(*primary_key)})")
        for column in _FOREIGN_KEYS.get(name, []):
            parent_table = spec.links[column]
            reference = (
                f"{parent_table} ({self._quoted(TABLES[parent_table].id_column)})"
            )
            definitions.append(
                f"FOREIGN KEY ({self._quoted(column)}) REFERENCES {reference}"
            )
        self.execute(f"CREATE TABLE {name} ({', '.join(definitions)})")

    def copy_rows(self, source: str, target: str, columns: Sequence[str]) -> None:
        digest = f"CAST({self._quoted(KEY_DIGEST)} AS {_DIGEST_TYPE})"
        values = ", ".join(
            digest if name == KEY_DIGEST else self._quoted(name) for name in columns
        )
        self.execute(
            f"INSERT INTO {target} ({self._quoted(*columns)}) SELECT {values} FROM {source}"
        )

    def _quoted(self, *columns: str) -> str:
        return ", ".join(map(self._dialect.quoteIdentifier, columns))

    def _type(self, kind: str) -> str:
        spark_type = self._jvm.org.apache.spark.sql.types.DataType.fromDDL(kind)
        if kind.startswith("array") and self._dialect.getJDBCType(spark_type).isEmpty():
            return self._type("string")
        return self._source.JdbcUtils.getJdbcType(
            spark_type, self._dialect
        ).databaseTypeDefinition()

    def _for_table(self, name: str):
        options = self._jvm.PythonUtils.toScalaMap(self._options | {"dbtable": name})
        return self._source.JdbcOptionsInWrite(options)


def _cast_to_string_sql(part: str) -> str:
    return f"string({part})"
