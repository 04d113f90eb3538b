"""The stress scenario sheet exported as CSV, whose header is preceded by title lines.

The file is read as text; line order comes from ``monotonically_increasing_id`` (increasing within
and across the file's partitions). Only the first few non-blank lines (titles and header) are fetched
to the driver; the data lines are parsed by ``from_csv`` on the executors with the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.tables import SCHEMAS

TITLE_LINES = 2


def read_csv_after_preamble(spark: SparkSession, path: str, schema: T.StructType, title_lines: int = TITLE_LINES,
                            sep: str = ",") -> DataFrame:
    """Rows after the header, which is the (title_lines + 1)-th non-blank line; typed by ``schema`` by
    position and named by the header."""
    lines = (spark.read.text(path).withColumn("_pos", F.monotonically_increasing_id())
             .filter(F.trim(F.col("value")) != ""))
    lead = lines.orderBy("_pos").limit(title_lines + 1).collect()
    if len(lead) <= title_lines:
        raise ValueError(f"{path} has no header after {title_lines} title lines")
    header_pos = lead[-1]["_pos"]
    header_df = spark.createDataFrame([(lead[-1]["value"],)], "line STRING")
    names = header_df.select(F.from_csv("line", ", ".join(f"c{i} STRING" for i in range(len(schema.fields))),
                                        {"sep": sep, "escape": '"'}).alias("h")).select("h.*").first()
    header = [names[i] if names[i] is not None else schema.fields[i].name for i in range(len(schema.fields))]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = (lines.filter(F.col("_pos") > header_pos)
              .select(F.from_csv("value", ddl, {"sep": sep, "escape": '"'}).alias("r")).select("r.*"))
    return parsed.toDF(*[h.strip() for h in header])


def stress_sheet_csv_load(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_after_preamble(spark, path, SCHEMAS["stress_scenarios"])
