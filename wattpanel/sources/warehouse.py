"""A catalog database of Parquet tables. Writes are idempotent: a retry never duplicates or loses rows."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wattpanel.functions.columns import alias_columns
from wattpanel.limits import MAX_CHANGE_BYTES, MAX_CHANGE_SETS
from wattpanel.session import default_settings
from wattpanel.sources import folders
from wattpanel.sources.scratch import MaterializedFrame, new_scratch_path
from wattpanel.sources.versions import TableVersion

# Compact change sets into the base only once they exceed this fraction of its size, to limit write amplification.
_COMPACTION_RATIO = 0.25

# A task that writes fewer partitions than this keeps a file open for each, instead of sorting all its rows by
# partition. An open file buffers at most one row group in memory.
MAX_OPEN_FILES = 32
_ROW_GROUP_BYTES = 16 * 1024 * 1024


def validate_identifier(name: object) -> str:
    """Validate that ``name`` is a safe table, view or folder name, and return it as a string."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", str(name)):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores, and no underscore first"
        )
    return str(name)


def quote_sql_string(value: str) -> str:
    """Quote a string literal for DDL, which cannot be parameterized. Prevents injection and variable substitution."""
    return (
        "'"
        + re.sub(r"['\\${}]", lambda match: f"\\u{ord(match.group()):04x}", value)
        + "'"
    )


@dataclass(frozen=True)
class Table:
    """The name and layout of a table.

    A table without a ``schema``, such as a report, uses the schema of the DataFrame written to it. With
    a schema, input columns are matched by name, and all are required unless listed in ``optional``.
    A table with a ``key`` supports upserts.
    """

    name: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        validate_identifier(self.name)

    def holding(self, df: DataFrame) -> Table:
        """Return this table, using the schema of ``df`` if it declares none."""
        return replace(self, schema=df.schema) if self.schema is None else self

    def align(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``df`` to match the table schema."""
        if self.schema is None or self.schema == df.schema:
            return df
        input_types = dict(df.dtypes)
        missing_columns = [
            name
            for name in self.schema.names
            if name not in input_types and name not in self.optional
        ]
        if missing_columns:
            raise ValueError(
                f"rows for table {self.name} lack the columns {', '.join(missing_columns)}"
            )
        cast_columns = {
            name: (F.col(name) if name in input_types else F.lit(None)).cast(
                self.schema[name].dataType
            )
            for name in self.schema.names
            if input_types.get(name) != self.schema[name].dataType.simpleString()
        }
        return df.withColumns(cast_columns).select(*self.schema.names)

    def cluster(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` so that each file covers its own range of the partition and cluster columns.

        The source partition ID is a tiebreaker, so that even a heavily skewed key is spread across tasks.
        """
        if not self.cluster_by:
            return df
        return df.repartitionByRange(
            *self.partition_by, *self.cluster_by, F.spark_partition_id()
        )


class Warehouse:
    """Manages the tables of one database, which is created if absent. Assumes one writer per partition at a time."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        location_clause = (
            f"LOCATION {quote_sql_string(folders.qualify_path(spark, location))}"
            if location
            else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{validate_identifier(database)}` {location_clause}"
        )
        self.spark = spark
        self.database = database
        self.location = unquote(
            spark.catalog.getDatabase(f"`{database}`").locationUri
        ).rstrip("/")
        if location and folders.qualify_path(spark, location) != folders.qualify_path(
            spark, self.location
        ):
            raise ValueError(
                f"database {database} already exists in {self.location}, not in {location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse whose files last until the application ends."""
        return cls(spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark))

    def full_name(self, name: str) -> str:
        """Return the database-qualified SQL name of a table or view."""
        return f"`{self.database}`.`{validate_identifier(name)}`"

    def path(self, table: Table) -> str:
        """Return the folder that currently holds the table's files."""
        return self._version(table).folder

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created, in this session or an earlier one."""
        return folders.exists(self.spark, self.path(table))

    def has_rows(self, table: Table) -> bool:
        """Return whether the table exists and is non-empty. The table must declare a schema."""
        return self.exists(table) and not self.read(table).isEmpty()

    def create(self, table: Table) -> None:
        """Create the table if absent and sync its partitions to the catalog, leaving existing data unchanged.

        A keyed table is exposed to SQL as a view that applies its change sets.
        """
        version = self._version(table)
        if not table.key:
            self._register(table, version.folder)
            return
        self._register(
            replace(table, name=f"{table.name}_base{version.slot}"), version.folder
        )
        self._define_view(table, version)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows. Raises ``LookupError`` if the table does not exist."""
        version = self._version(table)
        if not folders.exists(self.spark, version.folder):
            raise LookupError(
                f"table {self.database}.{table.name} does not exist; run the job that writes it first"
            )
        if table.schema is None:
            return self.spark.read.parquet(version.folder)
        df = self.spark.read.schema(table.schema).parquet(version.folder)
        if version.changes:
            changes_df = self._changes(table, version)
            changed_keys = MaterializedFrame(
                changes_df.select(*table.key), version.n_bytes
            )
            df = changed_keys.drop_from(df, table.key).unionByName(
                _get_latest_changes(changes_df, table, version)
            )
        return df.select(*table.schema.names)

    def load(self, table: Table, df: DataFrame) -> int:
        """Cluster the unordered rows of ``df``, overwrite the table with them and return the row count."""
        observation = Observation()
        self.replace(
            table,
            table.cluster(table.align(df)).observe(
                observation, *alias_columns(n="count(*)")
            ),
        )
        return observation.get["n"]

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(table, df)
        return self.read(table.holding(df))

    def replace(
        self, table: Table, df: DataFrame, partition: str | int | None = None
    ) -> None:
        """Overwrite the whole table, or only the rows whose first partition column equals ``partition``.

        Files are sorted but rows are not shuffled: a table derived from a clustered one inherits its clustering.
        """
        self._write(table, df, partition, "static")

    def replace_partitions(
        self, table: Table, df: DataFrame, partition: str | int | None = None
    ) -> None:
        """Dynamically overwrite only the partitions present in ``df``, which must not read from the table itself."""
        self._write(table, df, partition, "dynamic")

    def upsert(self, table: Table, changes: MaterializedFrame) -> None:
        """Upsert ``changes``, replacing all stored rows with a matching key. Input keys must be unique and non-null.

        Only the input rows are written, as a change set. Change sets are periodically merged into one, or compacted.
        Compaction shuffles and rewrites the whole table, so it waits for multiple sets: a single one is cheap to read.
        """
        self._check_layout(table)
        version = self._version(table).with_change(changes.n_bytes)
        if not any(
            "=" in name for name in folders.list_names(self.spark, version.folder)
        ) and not self.has_rows(table):
            self.load(table, changes.rows)
            return
        self._write_changes(table, changes.rows, version, rebalance=changes.is_small)
        change_bytes = (
            folders.size(self.spark, version.changes_folder)
            if len(version.changes) > 1
            else 0
        )
        if change_bytes > MAX_CHANGE_BYTES.of(
            self.spark
        ) and change_bytes > _COMPACTION_RATIO * folders.size(
            self.spark, version.folder
        ):
            self.compact(table)
        elif len(version.changes) > MAX_CHANGE_SETS.of(self.spark):
            merged_df = _get_latest_changes(
                self._changes(table, version), table, version
            )
            self._write_changes(table, merged_df, version.with_folded_changes())

    def compact(self, table: Table) -> None:
        """Compact the table's change sets into a new base, so that reads need no join."""
        if self._version(table).changes:
            self.load(table, self.read(table))

    def _version(self, table: Table) -> TableVersion:
        base_paths = (
            f"{self.location}/{table.name}",
            f"{self.location}/_alternate/{table.name}",
        )
        return (
            TableVersion.current(self.spark, base_paths)
            if table.key
            else TableVersion(base_paths)
        )

    def _changes(self, table: Table, version: TableVersion) -> DataFrame:
        paths = (
            f"{version.changes_folder}/change={change_id}"
            for change_id in version.changes
        )
        reader = self.spark.read.schema(_change_set_table(table).schema).option(
            "basePath", version.changes_folder
        )
        return reader.parquet(*paths)

    def _write_changes(
        self, table: Table, df: DataFrame, version: TableVersion, rebalance: bool = True
    ) -> None:
        """Write and commit the version's latest change set. ``rebalance`` avoids producing many small files."""
        path = f"{version.changes_folder}/change={version.changes[-1]}"
        df = table.align(df)
        (df.hint("rebalance") if rebalance else df).write.parquet(
            path, mode="overwrite"
        )
        version.commit(self.spark)
        self._define_view(table, version)

    def _define_view(self, table: Table, version: TableVersion) -> None:
        base_name, changes_name = (
            f"{table.name}_{suffix}{version.slot}" for suffix in ("base", "changes")
        )
        columns = ", ".join(table.schema.names)
        key = ", ".join(table.key)
        query = f"SELECT {columns} FROM {self.full_name(base_name)}"
        if version.changes:
            active_partitions = [f"change={change_id}" for change_id in version.changes]
            self._register(
                replace(_change_set_table(table), name=changes_name),
                version.changes_folder,
                active_partitions,
            )
            query = f"""
                WITH live AS (
                    SELECT * FROM {self.full_name(changes_name)}
                    WHERE change BETWEEN {version.changes[0]} AND {version.changes[-1]}
                )
                {query} LEFT ANTI JOIN (SELECT {key} FROM live) USING ({key})
                UNION ALL
                SELECT newest.* FROM (SELECT max_by(struct({columns}), change) AS newest FROM live GROUP BY {key})
            """
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(table.name)} AS {query}"
        )

    def _register(
        self, table: Table, path: str, written_partitions: Sequence[str] | None = None
    ) -> None:
        """Register ``path`` as a catalog table. If it is already registered, only ``written_partitions`` need adding."""
        name = self.full_name(table.name)
        if written_partitions is not None and self.spark.catalog.tableExists(name):
            partition_specs = " ".join(map(_partition_clause, written_partitions))
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}"
                if written_partitions
                else f"REFRESH TABLE {name}"
            )
            return
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in table.schema
        )
        clauses = [f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet"]
        if table.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(table.partition_by)})")
        if table.cluster_by:
            clauses.append(
                f"TBLPROPERTIES ('clustered_by' = '{','.join(table.cluster_by)}')"
            )
        folders.create(self.spark, path)
        self.spark.sql(" ".join([*clauses, f"LOCATION {quote_sql_string(path)}"]))
        self.spark.sql(
            f"REPAIR TABLE {name} SYNC PARTITIONS"
            if table.partition_by
            else f"REFRESH TABLE {name}"
        )

    def _register_part(self, table: Table, partition_path: str) -> None:
        """Sync one top-level partition to the catalog without listing the others."""
        name, path, written_partitions = (
            self.full_name(table.name),
            self.path(table),
            [partition_path],
        )
        for _ in table.partition_by[1:]:
            children = (
                (parent, entry)
                for parent in written_partitions
                for entry in folders.list_names(self.spark, f"{path}/{parent}")
            )
            written_partitions = [
                f"{parent}/{entry}" for parent, entry in children if "=" in entry
            ]
        self._register(table, path, written_partitions)
        for (catalog_partition,) in self.spark.sql(
            f"SHOW PARTITIONS {name} {_partition_clause(partition_path)}"
        ).collect():
            if catalog_partition not in written_partitions:
                self.spark.sql(
                    f"ALTER TABLE {name} DROP {_partition_clause(catalog_partition)}"
                )

    def _check_layout(self, table: Table) -> None:
        partition_columns = (
            name.partition("=")[0]
            for name in folders.list_names(self.spark, self.path(table))
            if "=" in name
        )
        existing_column = next(partition_columns, None)
        if existing_column and (existing_column,) != table.partition_by[:1]:
            raise ValueError(
                f"table {table.name} is partitioned by {existing_column}: another kind of job maintains it"
            )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        partition: str | int | None,
        overwrite_mode: str,
    ) -> None:
        self._check_layout(table)
        table = table.holding(df)
        version = self._version(table).with_new_base()
        if table.key and (partition is not None or overwrite_mode != "static"):
            raise ValueError(
                f"table {table.name} has a key: replace it whole, or upsert"
            )
        path = version.folder
        partition_columns = table.partition_by
        if partition is None:
            df = table.align(df)
        else:
            # Spark stages uncommitted files under the output path. If that were the table root, a
            # rerun would commit files left by a killed run together with its own.
            static_column, *partition_columns = partition_columns
            df = table.align(df.withColumn(static_column, F.lit(partition))).drop(
                static_column
            )
            path = f"{path}/{static_column}={validate_identifier(partition)}"
        options = {"partitionOverwriteMode": overwrite_mode}
        settings = {}
        if table.cluster_by:
            df = df.sortWithinPartitions(*partition_columns, *table.cluster_by)
        elif partition_columns:
            options["parquet.block.size"] = _ROW_GROUP_BYTES
            settings["spark.sql.maxConcurrentOutputFileWriters"] = MAX_OPEN_FILES
        with default_settings(df.sparkSession, settings):
            df.write.partitionBy(*partition_columns).options(**options).parquet(
                path, mode="overwrite"
            )
        if table.key:
            version.commit(self.spark)
        if partition is None:
            self.create(table)
        else:
            self._register_part(table, path.rpartition("/")[2])


def _change_set_table(table: Table) -> Table:
    """Return the table definition for the change sets of ``table``."""
    return Table(
        table.name,
        StructType([*table.schema, StructField("change", LongType())]),
        partition_by=("change",),
    )


def _get_latest_changes(
    changes_df: DataFrame, table: Table, version: TableVersion
) -> DataFrame:
    """Return the latest row for each key across the change sets."""
    if len(version.changes) == 1:
        return changes_df.drop("change")
    non_key_struct = F.struct(
        *(name for name in table.schema.names if name not in table.key)
    )
    return (
        changes_df.groupBy(*table.key)
        .agg(F.max_by(non_key_struct, "change").alias("row"))
        .select(*table.key, "row.*")
    )


def _partition_clause(partition_path: str) -> str:
    """Build a SQL ``PARTITION`` clause from a partition path relative to the table root."""
    column_values = (segment.partition("=") for segment in partition_path.split("/"))
    return "PARTITION ({})".format(
        ", ".join(
            f"{name} = {quote_sql_string(unquote(value))}"
            for name, _, value in column_values
        )
    )
