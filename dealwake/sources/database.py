"""Read and write relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwake.catalog import quoted
from dealwake.session import is_local_mode
from dealwake.sources.files import Folder
from dealwake.workspace import materialize, scratch_path, scratch_scope

# spark.dealwake.jdbc.url sets the JDBC URL. Other settings with this prefix are connection properties.
SETTINGS_PREFIX = "spark.dealwake.jdbc."

_TRANSFER_SIZES = {"batchsize": "10000", "fetchsize": "10000"}

# Ids often increment by a round number. Taking them modulo a prime avoids partition skew.
_HASH_PRIME = 1009


class Database:
    """JDBC client for a database whose tables have a bigint primary key named ``id``.

    ``properties`` holds the credentials and any other connection properties. Spark opens at most
    ``max_connections`` concurrent connections, one per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ) -> None:
        self._spark = spark
        self.url = url
        self._properties = dict(properties or {})
        self._connections = max_connections

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured in the Spark session, or None if no URL is set."""
        jdbc_conf = {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        properties = {
            key.removeprefix(SETTINGS_PREFIX): value for key, value in jdbc_conf.items()
        }
        return (
            cls(spark, properties.pop("url"), properties)
            if "url" in properties
            else None
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in Spark's JVM for local testing. Other processes cannot access it."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        # Strip the URI scheme because Derby parses whatever follows "//" as a hostname.
        folder = Folder(
            spark,
            scratch_path(spark, "database")
            .removeprefix("file://")
            .removeprefix("file:"),
        )
        folder.create()
        spark._jvm.System.setProperty(
            "derby.stream.error.file", folder.path_of("derby.log")
        )
        return cls(spark, f"jdbc:derby:{folder.path_of('reports')};create=true")

    def read(self, table: str) -> DataFrame:
        """Read a table in parallel, hash-partitioned by primary key so that outlier ids do not cause skew."""
        with self._statement() as (_, quote):
            partition_expr = (
                f"ABS(MOD(MOD({quote('id')}, {_HASH_PRIME}), {self._connections}))"
            )
        filters = [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(self._connections)
        ]
        return self._spark.read.jdbc(
            self.url,
            table,
            predicates=filters,
            properties=_TRANSFER_SIZES | self._properties,
        )

    def write(self, rows: DataFrame, table: str) -> None:
        """Sync a table to match ``rows`` exactly, creating it if it does not exist.

        Spark computes the diff, and only changed rows are deleted and inserted. The write is therefore
        idempotent, and an interrupted write is completed by the next one.
        """
        if not self.has_table(table):
            self._create(rows, table)
            self._insert(rows, table)
            return
        with scratch_scope(self._spark):
            existing = (
                self.read(table).select(*rows.columns).withColumn("_surplus", F.lit(1))
            )
            combined = existing.unionByName(rows.withColumn("_surplus", F.lit(-1)))
            net_counts = combined.groupBy(*rows.columns).agg(
                F.sum("_surplus").alias("_surplus")
            )
            differences = materialize(net_counts.where(F.col("_surplus") != 0))
            self.replace(
                table,
                differences.where("_surplus > 0"),
                differences.where("_surplus < 0").drop("_surplus"),
            )

    def replace(self, table: str, stale_rows: DataFrame, rows: DataFrame) -> None:
        """Delete the ids in ``stale_rows`` and upsert ``rows`` in one transaction, so readers never miss a row.

        Executors load a per-call staging table, which the database then applies. The operation is idempotent.
        """
        changes = rows.withColumn("_stays", F.lit(1)).unionByName(
            stale_rows.select("id"), allowMissingColumns=True
        )
        if changes.isEmpty():
            return
        staging_table = f"changes_{uuid4().hex[:16]}"
        self._insert(changes, staging_table)
        with self._statement() as (statement, quote):
            key = quote("id")
            columns = ", ".join(map(quote, rows.columns))
            connection = statement.getConnection()
            connection.setAutoCommit(False)
            try:
                # Without an index, a batch too large for a hash join is rescanned for every target row.
                statement.execute(
                    f"CREATE INDEX {staging_table}_id ON {staging_table} ({key})"
                )
                statement.execute(
                    f"DELETE FROM {table} WHERE {key} IN (SELECT {key} FROM {staging_table})"
                )
                select_upserts = (
                    f"SELECT {columns} FROM {staging_table} WHERE {quote('_stays')} = 1"
                )
                statement.execute(f"INSERT INTO {table} ({columns}) {select_upserts}")
                connection.commit()
            finally:
                connection.rollback()
                statement.execute(f"DROP TABLE {staging_table}")
                connection.commit()

    def refusal(self, table: str) -> Column:
        """Return a column with each row's first ``NOT NULL`` or string length violation, or null if it has none."""
        violations = [F.lit(None).cast("string")]
        with self._statement() as (statement, _):
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            for column_index in range(1, metadata.getColumnCount() + 1):
                name, max_length = metadata.getColumnName(
                    column_index
                ), metadata.getPrecision(column_index)
                if not metadata.isNullable(column_index):
                    violations.append(
                        F.when(F.isnull(quoted(name)), f"required:{name}")
                    )
                if (
                    metadata.getColumnClassName(column_index) == "java.lang.String"
                    and max_length > 0
                ):
                    violations.append(
                        F.when(F.length(quoted(name)) > max_length, f"too_long:{name}")
                    )
        return F.coalesce(*violations)

    def _create(self, rows: DataFrame, table: str) -> None:
        """Create the table with Spark's type mapping for the dialect. Coalescing ``id`` makes it ``NOT NULL``."""
        self._insert(
            rows.withColumn("id", F.coalesce("id", F.lit(0))).where(F.lit(False)), table
        )
        with self._statement() as (statement, quote):
            statement.execute(f"ALTER TABLE {table} ADD PRIMARY KEY ({quote('id')})")

    def _insert(self, rows: DataFrame, table: str) -> None:
        properties = (
            _TRANSFER_SIZES
            | {"numPartitions": str(self._connections)}
            | self._properties
        )
        rows.write.jdbc(self.url, table, "append", properties)

    def has_table(self, table: str) -> bool:
        with self._statement() as (statement, _):
            try:
                statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError:
                return False
        return True

    @contextmanager
    def _statement(self) -> Iterator[tuple]:
        """Yield a JDBC statement for SQL that Spark cannot issue, and a dialect-aware identifier quoting function."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            quote_char = connection.getMetaData().getIdentifierQuoteString()
            with closing(connection.createStatement()) as statement:
                yield statement, lambda name: quote_char + name.replace(
                    quote_char, 2 * quote_char
                ) + quote_char
