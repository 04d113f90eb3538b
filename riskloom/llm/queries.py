"""Jobs over the corpus tables of a folder (``documents``, ``embeddings``, ``pages``, ``labels``): one result each.

Every job takes ``(spark, data_dir)``, applies one operator with its production parameters to the whole table and
returns all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (benchmark_matches, embedding_dedup, exact_dedup, language_id, line_quality, masked_lm,
                          minhash_dedup, sequence_packing, source_mixing, toxicity, url_templates)
from riskloom.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return minhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts, marked by indexing the whole table in a new digest index."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"), exact_dedup.DigestIndex(spark))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document when sources weigh 5, 2, 1 in turn."""
    plan = source_mixing.repetition_plan(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "row.source")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048."""
    return sequence_packing.pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    model = language_id.train(docs, ~held_out)
    return language_id.predict(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of 0.93 or more."""
    return embedding_dedup.linked_vectors(read_table(spark, data_dir, "embeddings"))


SITE_RULES = [url_templates.Rule("allow", "org", "/"), url_templates.Rule("block", "example.org", "/es/"),
              url_templates.Rule("block", "example.org", "/en/1"), url_templates.Rule("allow", "com", "/fr/"),
              url_templates.Rule("block", "com", "/de/")]


def judged_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages allowed or blocked by the site rules, and by templates learned from them where no rule fits."""
    return url_templates.judged_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = _fold(5) == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), labels, ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    held_out = _fold(5) == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = line_quality.quality_scores(read_table(spark, data_dir, "documents"), labels, ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of all of them."""
    return masked_lm.pseudo_likelihoods(read_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of ten words or more that benchmark items share with it."""
    found = benchmark_matches.matched_passages(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda match: match["item_id"].cast("string"))))
    return found.select("doc_id", "n_words", benchmark_matches.words_in_matches(F.col("matches")).alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items), 256)
                        .alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))
