"""Tables in databases, search indexes or files, each described by a Spark format and its options."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructType

from clickmill.functions.text import quoted
from clickmill.sources.folders import Folder

FILE_FORMATS = ("parquet", "orc", "json")
# JSON Lines doesn't preserve column order or all-null columns, so the schema is written to this sidecar file.
SCHEMA_FILE = "_schema.json"


class ColumnMismatch(ValueError):
    """Raised when a DataFrame's schema is incompatible with the existing target table."""


@dataclass(frozen=True)
class Store:
    """A table's data source format and options. Options are excluded from ``repr`` as they may contain passwords."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the columns in ``schema`` by name, cast to the declared types."""
        reader = spark.read.format(self.format).options(**self.options)
        if self.format in FILE_FORMATS:
            return reader.schema(schema).load()
        fields = StructType.fromDDL(schema)
        return reader.load().selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in fields
            )
        )

    def replace_rows(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, preserving its schema and any database grants.

        Creates the table if it doesn't exist. Otherwise the schema is validated first, because Spark
        truncates the table before it detects a mismatch.
        """
        aligned_df = align_columns(df, self._columns_for(df))
        aligned_df.write.format(self.format).options(**self.options).option(
            "truncate", "true"
        ).mode("overwrite").save()
        if self.format == "json":
            Folder(df.sparkSession, self.options["path"]).write_text(
                SCHEMA_FILE, aligned_df.schema.json()
            )

    def _columns_for(self, df: DataFrame) -> StructType:
        spark = df.sparkSession
        if self.format not in FILE_FORMATS:
            df.limit(0).write.format(self.format).options(**self.options).mode(
                "ignore"
            ).save()
        elif ((folder := Folder(spark, self.options["path"])) / SCHEMA_FILE).exists():
            return StructType.fromJson(json.loads(folder.read_text(SCHEMA_FILE)))
        elif self.format == "json" or not folder.names():
            return df.schema
        return spark.read.format(self.format).options(**self.options).load().schema


def align_columns(df: DataFrame, target: StructType) -> DataFrame:
    """Validate ``df`` against ``target`` and reorder its columns to match, filling missing columns with nulls."""
    target_types = {column.name: _type_name(column.dataType) for column in target}
    mismatched = [
        column.name
        for column in df.schema
        if target_types.get(column.name) != _type_name(column.dataType)
    ]
    if mismatched:
        raise ColumnMismatch(
            f"the target lacks these columns, or has them with another type: {', '.join(mismatched)}"
        )
    null_exprs = {
        name: f"CAST(NULL AS {target_types[name]}) AS {quoted(name)}"
        for name in target_types.keys() - df.columns
    }
    return df.selectExpr(*(null_exprs.get(name, quoted(name)) for name in target_types))


def _type_name(data_type: DataType) -> str:
    return "string" if isinstance(data_type, StringType) else data_type.simpleString()


def parquet(path: str) -> Store:
    """Create a store for a Parquet file or directory."""
    return Store("parquet", {"path": path})


def json_lines(path: str) -> Store:
    """Create a store for JSON Lines files."""
    return Store("json", {"path": path})


def jdbc(url: str, table: str, **options: str) -> Store:
    """Create a store for a JDBC table. Pass ``partitionColumn`` and its bounds to read a large table in parallel."""
    return Store(
        "jdbc",
        {
            "url": url,
            "dbtable": table,
            "fetchsize": "10000",
            "batchsize": "10000",
            **options,
        },
    )


def cassandra(
    keyspace: str, table: str, host: str, port: int = 9042, **options: str
) -> Store:
    """Create a store for a Cassandra table. Requires the Spark Cassandra connector."""
    connection = {
        "spark.cassandra.connection.host": host,
        "spark.cassandra.connection.port": str(port),
    }
    return Store(
        "org.apache.spark.sql.cassandra",
        {"keyspace": keyspace, "table": table, **connection, **options},
    )


def elasticsearch(
    index: str,
    nodes: str,
    port: int = 9200,
    wan_only: bool = True,
    ssl: bool = False,
    **options: str,
) -> Store:
    """Create a store for an Elasticsearch index. Requires the Elasticsearch-Hadoop connector."""
    settings = {
        "es.resource": index,
        "es.nodes": nodes,
        "es.port": str(port),
        "es.nodes.wan.only": str(wan_only).lower(),
        "es.net.ssl": str(ssl).lower(),
    }
    return Store("org.elasticsearch.spark.sql", {**settings, **options})


STORE_KINDS = {
    factory.__name__: factory
    for factory in (parquet, json_lines, jdbc, cassandra, elasticsearch)
}


def store_from_settings(settings: Mapping[str, object]) -> Store:
    """Create a store from settings such as ``{"kind": "jdbc", "url": ..., "table": ...}``."""
    kwargs = dict(settings)
    kind = kwargs.pop("kind", None)
    if kind not in STORE_KINDS:
        raise ValueError(
            f"a store's kind must be one of {', '.join(STORE_KINDS)}, not {kind!r}"
        )
    return STORE_KINDS[kind](**kwargs)
