"""Read a directory of JSON files into a DataFrame of raw documents."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from remitflow.filesystem import Folder
from remitflow.functions.dates import instant_as_utc
from remitflow.operators.keyed import union_by_name
from remitflow.schemas import LONG, STRING, UTC_TIMESTAMP, build_schema
from remitflow.sources.tables import empty_dataframe

DOCUMENTS = build_schema(
    path=STRING, modified_at=UTC_TIMESTAMP, length=LONG, body=STRING
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read one row per `.json` file under `folder`. Return an empty DataFrame if it does not exist.

    Spark lists zero-byte files but never reads them, so their rows are null except for `path`.
    """
    if not Folder(spark, folder).exists():
        return empty_dataframe(spark, DOCUMENTS)
    files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    documents = files.select(
        col("_metadata.file_path").alias("path"),
        instant_as_utc(col("modificationTime")).alias("modified_at"),
        "length",
        col("content").cast(STRING).alias("body"),
    )
    listed_paths = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    # Normalize URIs without a host: inputFiles() returns scheme:///path, but _metadata.file_path uses scheme:/path.
    listed_paths = listed_paths.withColumn(
        "path", regexp_replace("path", r"^([^:/]+):///", "$1:/")
    )
    return union_by_name(documents, listed_paths.join(documents, "path", "left_anti"))
