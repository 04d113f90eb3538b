"""A folder of CSV exports with header lines, loaded as typed tables keyed by file stem. NAME.csv may be a folder of parts.

Rows with more fields than the header are skipped; rows with fewer are kept and padded with nulls.
Known tables get their declared schema (no inference pass); others are inferred. Every file is read
by Spark's CSV source in parallel; the only driver-side reads are the file listing and header lines.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.tables import SCHEMAS

# A comma outside quotes: an even number of quotes follows it.
_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'


def csv_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Stem -> path for every ``*.csv`` in the folder, a file or a folder of parts, listed through Spark (any file system)."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path").collect())
    top = posixpath.basename(folder.rstrip("/"))
    found = {}
    for path in sorted(r["path"] for r in listing):
        parent = posixpath.dirname(path)
        if posixpath.basename(parent) != top:
            path = parent
        if path.endswith(".csv") and posixpath.basename(posixpath.dirname(path)) == top:
            found[posixpath.splitext(posixpath.basename(path))[0]] = path
    return found


def _reader(spark: SparkSession, multiline: bool):
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", multiline))


def header_columns(spark: SparkSession, path: str, multiline: bool = False) -> list[str]:
    return _reader(spark, multiline).csv(path).columns


def load_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool = False) -> DataFrame:
    """One CSV file (or glob) with over-long rows skipped and short rows padded with nulls.

    Fields are read as text into the header's columns. Rows with another number of fields are marked by the
    reader with their text, and the fields counted in it tell long rows from short ones. Empty fields become null;
    text is cast to the declared (or inferred) types.
    """
    header = header_columns(spark, path, multiline)
    if schema is None or [f.name for f in schema.fields] != header:
        schema = _reader(spark, multiline).option("inferSchema", True).csv(path).schema
    texts = T.StructType([T.StructField(f"_f{i}", T.StringType(), True) for i in range(len(header))]
                         + [T.StructField("_odd_row", T.StringType(), True)])
    raw = (_reader(spark, multiline).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_odd_row")
           .option("columnPruning", False)
           .schema(texts).csv(path))
    # Spark refuses to read the marker alone, as a plain count would; hence the empty part of a real column.
    row = F.concat_ws("", "_odd_row", F.left("_f0", F.lit(0)))
    fields = F.size(F.split(row, _SEPARATOR, -1))
    kept = raw.filter(F.col("_odd_row").isNull() | (fields <= len(header)))
    cols = []
    for i, f in enumerate(schema.fields):
        text = F.nullif(F.col(f"_f{i}"), F.lit(""))
        cols.append((text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)).alias(f.name))
    return kept.select(*cols)


def load_csv_folder(spark: SparkSession, folder: str, multiline: bool = False) -> dict[str, DataFrame]:
    """Every ``*.csv`` in the folder, keyed by file stem."""
    return {stem: load_csv(spark, path, SCHEMAS.get(stem), multiline)
            for stem, path in csv_files(spark, folder).items()}


def csv_load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows loaded and header columns per table."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                    F.lit(len(df.columns)).cast("int").alias("column_count")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
