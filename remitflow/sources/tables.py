"""Read input tables from files or a catalog and validate them against their declared schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StructField,
    StructType,
    TimestampType,
)

from remitflow import schemas
from remitflow.errors import SchemaMismatchError
from remitflow.functions.dates import instant_as_utc

_SELF_DESCRIBING_FORMATS = ("parquet", "orc")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def conform_to_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Return `df` with exactly the columns declared in `schema`.

    Only lossless casts are applied. Any other mismatch, such as an amount stored as a double,
    raises `SchemaMismatchError` before any rows are read. Unrounded amounts with more digits
    than declared keep their source type, so that they are rounded only once.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    amount_type = actual_types.get(schemas.AMOUNT)
    if isinstance(amount_type, DecimalType) and not _is_safe_cast(
        amount_type, schemas.UNROUNDED_AMOUNT
    ):
        schema = schemas.with_unrounded_type(schema, amount_type)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is "
        + (
            actual_types[field.name].simpleString()
            if field.name in actual_types
            else "missing"
        )
        for field in schema
        if field.name not in actual_types
        or not _is_safe_cast(actual_types[field.name], field.dataType)
    ]
    if mismatches:
        raise SchemaMismatchError(f"table {name}: " + "; ".join(mismatches))
    return df.select(
        *(_cast_to_declared_type(field, actual_types[field.name]) for field in schema)
    )


def _is_safe_cast(actual: DataType, declared: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= declared.precision - declared.scale
        )
        return integer_digits_fit and actual.scale <= declared.scale
    widening_casts = [
        (schemas.INT, schemas.LONG),
        (TimestampType(), schemas.UTC_TIMESTAMP),
    ]
    return actual == declared or (actual, declared) in widening_casts


def _cast_to_declared_type(field: StructField, actual_type: DataType) -> Column | str:
    if actual_type == field.dataType:
        return field.name
    if actual_type == TimestampType():
        return instant_as_utc(col(field.name)).alias(field.name)
    return col(field.name).cast(field.dataType)


class Inputs:
    """The jobs' input tables. Each is loaded and validated lazily on first access."""

    adjudications: DataFrame
    provider_accounts: DataFrame
    payments: DataFrame
    payment_records: DataFrame
    gl_claim_status: DataFrame
    response_files: DataFrame
    gl_pages: DataFrame
    batch_runs: DataFrame

    def __init__(
        self, open_table: Callable[[str], DataFrame], folder: str | None = None
    ):
        """`open_table` maps a table name to a DataFrame from any source that Spark can read.

        `folder` is the tables' base directory, if they are file-based.
        """
        self._open_table = open_table
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.INPUT_TABLES:
            raise AttributeError(name)
        table = conform_to_schema(
            self._open_table(name), schemas.INPUT_TABLES[name], name
        )
        setattr(self, name, table)
        return table

    def replacing(self, **overrides: DataFrame) -> "Inputs":
        """Return a copy with some tables overridden, for example by data read from a folder of JSON documents."""
        return Inputs(
            lambda name: (
                overrides[name] if name in overrides else self._open_table(name)
            ),
            self.folder,
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> "Inputs":
        """Read tables from `<folder>/<table>.<format>`, in Parquet, ORC, JSON Lines or CSV with a header."""

        def open_table(name: str) -> DataFrame:
            reader = spark.read.format(file_format)
            if file_format not in _SELF_DESCRIBING_FORMATS:
                schema = schemas.with_unrounded_type(
                    schemas.INPUT_TABLES[name], schemas.MAX_PRECISION_AMOUNT
                )
                reader = reader.schema(schema).option("mode", "FAILFAST")
            if file_format == "csv":
                reader = reader.options(
                    header=True, enforceSchema=False, multiLine=True
                )
            return reader.load(f"{folder}/{name}.{file_format}")

        return cls(open_table, folder)

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> "Inputs":
        """Read tables named `<namespace>.<table>` from a catalog, such as a warehouse connected over JDBC."""
        return cls(lambda name: spark.table(f"{namespace}.{name}"))
