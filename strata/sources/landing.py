"""Landing-zone readers.

A landing feed is header CSV dropped into folders (``<feed>/yyyy/MM/dd/`` for
dated snapshots, flat for monthly files). A feed table is what a file reader
delivers from it: every business column as text plus ``source_file`` (the
landing path) and ``file_mtime`` (when the file landed). Both readers below
produce that shape, so everything downstream is indifferent to where rows
came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINEAGE = ("source_file", "file_mtime")

# CSV options for fields holding commas, line breaks and doubled quotes.
MULTILINE_CSV = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
PLAIN_CSV = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


# Stand-in for a quoted empty field while parsing; turned back into ''.
EMPTY_MARKER = "\u0000"


def keep_empty_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn the parse marker of quoted empty fields (``""``) back into ''.

    An unquoted empty field stays NULL, so NULL and '' survive a CSV round
    trip as different values.
    """
    return df.withColumns({c: F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)) for c in columns})


def text_schema(columns: Sequence[str]) -> T.StructType:
    """All-string schema: bronze keeps raw text and types nothing."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_feed_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one delivered feed table ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def with_file_lineage(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``file_mtime`` from the hidden file metadata."""
    return df.withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            "file_mtime": F.col("_metadata.file_modification_time"),
        }
    )


#: Holds the whole text of a record whose number of fields differs from the header's; NULL where it fits.
RESCUED = "_rescued_data"


def csv_reader(reader, columns: Sequence[str], multiline: bool = False, rescue: bool = False):
    """Sets a batch or stream reader up for header CSV with every column as text.

    With ``rescue``, records with too few or too many fields are kept whole in
    :data:`RESCUED` and don't disturb their neighbours.
    """
    schema = text_schema([*columns, RESCUED] if rescue else columns)
    reader = reader.schema(schema).options(**(MULTILINE_CSV if multiline else PLAIN_CSV)).option("emptyValue", EMPTY_MARKER)
    if rescue:  # all fields have to be counted, whichever columns are read
        reader = reader.option("columnNameOfCorruptRecord", RESCUED).option("columnPruning", "false")
    return reader


def csv_glob_scan(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    multiline: bool = False,
    recursive: bool = True,
    rescue: bool = False,
) -> DataFrame:
    """Read header CSV under ``path`` (a folder or glob), every column as text.

    The schema is given, never inferred, so the read is a single pass; files
    bind columns by position, so callers should validate headers of foreign
    drops. ``recursive`` descends into dated sub-folders; otherwise folders
    named ``column=value`` add that column. ``rescue`` keeps records that don't
    fit in a column of their own.
    """
    reader = csv_reader(spark.read, columns, multiline, rescue)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return with_file_lineage(keep_empty_strings(reader.csv(path), columns))


def split_malformed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fitting rows as feed rows, and (source_file, text) of those that were rescued."""
    business = [c for c in rows.columns if c not in (RESCUED, *LINEAGE)]
    # Naming business columns keeps the reader from skipping the fields it has to count.
    seen = F.col(RESCUED).isNotNull() & (F.length(F.concat_ws("", *business)) >= 0)
    return rows.where(F.col(RESCUED).isNull()).drop(RESCUED), rows.where(seen).select("source_file", RESCUED)


def audit_columns(df: DataFrame) -> DataFrame:
    """Stamp rows with the ingestion time."""
    return df.withColumn("ingestion_ts", F.current_timestamp())
