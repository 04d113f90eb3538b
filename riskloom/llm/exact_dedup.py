"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of documents is reduced to one row per digest,
sort-merge anti-joined with the index (whose side needs no shuffle), and what is new is appended, so that later
batches are compared with everything seen before while only digests are read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.id_filter import with_possible
from riskloom.session import cut_lineage, new_run_dir

# A bucket's digests are sorted by one task; a small first batch leaves room for later ones.
BUCKET_DIGESTS = 2_000_000
LEAST_BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which every run of white space reads as one space; null reads as empty."""
    return F.unhex(F.sha2(F.encode(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), "UTF-8"),
                          256))


class DigestIndex:
    """Digests of all texts seen so far, with the id of the document that stands for each.

    ``path`` is a folder on storage that every executor shares; an index written there by an earlier session is
    taken up again, with the number of buckets it was made with. Without a path a new index is made below the
    session's checkpoint folder. The number of buckets follows from the first batch unless it is given.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.path = path or new_run_dir(spark, "digest_index")
        self.buckets = buckets

    def rows(self) -> DataFrame:
        return self.spark.read.schema("digest BINARY, keep_id BIGINT").parquet(self.path)

    def _fix_buckets(self, digests: int) -> int:
        """The number written beside the index, or that for a new one."""
        beside = f"{self.path}-buckets"
        try:
            return self.spark.read.schema("buckets INT").parquet(beside).first()["buckets"]
        except AnalysisException:
            buckets = self.buckets or max(LEAST_BUCKETS, -(-digests // BUCKET_DIGESTS))
            self.spark.createDataFrame([(buckets,)], "buckets INT").coalesce(1).write.parquet(beside)
            return buckets

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Indexes a batch; returns ``id, digest, keep_id, group_size`` for each of its rows.

        ``keep_id`` is the id that stands for the text: that of an earlier batch, else the smallest of this one.
        ``group_size`` counts the batch's rows with that text. Null and empty texts are equal texts. Rows without
        an id count, but stand for a text only where no equal row has an id; ``keep_id`` is null then. A batch
        that is added twice gives the same answer twice. Other columns are ignored.
        """
        digests = cut_lineage(docs.select(F.col(id_col).cast("long").alias("id"),
                                          text_digest(F.col(text_col)).alias("digest")))
        groups = cut_lineage(digests.groupBy("digest").agg(F.min("id").alias("keep_id"),
                                                           F.count("*").alias("group_size")))
        buckets, name = self._fix_buckets(groups.count()), f"digest_index_{uuid.uuid4().hex}"
        # Only a table of the catalog keeps its buckets; it is taken off again, its files stay.
        self.spark.sql(f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT) USING parquet "
                       f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{self.path}'")
        try:
            known = self.spark.table(name).select("digest").hint("merge")
            new = groups.select("digest", "keep_id").join(known, "digest", "left_anti")
            new.repartition(buckets, "digest").write.insertInto(name)
            self.spark.catalog.refreshTable(name)
            # Written, so that the join below can split a text with very many copies over several tasks.
            sizes = cut_lineage(groups.select("digest", "group_size").join(self.spark.table(name), "digest"))
        finally:
            self.spark.sql(f"DROP TABLE {name}")
        return digests.join(sizes, "digest").select("id", "digest", "keep_id", "group_size")


def mark_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest id is kept; rows that repeat id and text share the mark, and rows
    without an id are kept where no equal row has one.
    """
    return index.add(docs).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def distinct_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents whose text is new to the index, one row for each text, with all their columns.

    A text whose rows all lack an id keeps one of them.
    """
    marked = cut_lineage(index.add(docs))
    shared = marked.where("group_size > 1 or not id <=> keep_id").select("id")
    rows = with_possible(docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                                     text_digest(F.col("text")).alias("digest")), shared)
    kept = marked.where("id <=> keep_id").select("id", "digest").distinct().hint("merge")
    # The join spreads equal texts over tasks by id; equal rows with equal ids meet and the first stays.
    doubtful = rows.where("possible")
    same = (doubtful["digest"] == kept["digest"]) & doubtful["id"].eqNullSafe(kept["id"])
    once = Window.partitionBy("digest", "id").orderBy(F.lit(0))
    first = doubtful.join(kept, same, "left_semi").withColumn("copy", F.row_number().over(once)).where("copy = 1")
    return rows.where("not possible").select("row.*").unionByName(first.select("row.*"))
