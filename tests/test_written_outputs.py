"""Jobs that must leave tables behind write them where they are told, and the tables read back."""

from __future__ import annotations

import json
import os
import tempfile

from riskloom.plans import credit, ehr, profiling


def _fresh() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="written-"), "out")


def test_credit_report_writes(spark, sf001):
    out = _fresh()
    report = credit.credit_risk_report(spark, sf001, output_dir=out).collect()
    assert [r["period"] for r in report] == list(range(2, 11))
    for name in ("rating_panel", "transition_matrix", "pd_and_expected_loss_by_rating", "migration_stress_loss",
                 "migration_stress_skipped_rows", "lgd_stress_skipped_rows"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    assert spark.read.parquet(f"{out}/transition_matrix").count() == 576


def test_relational_map_writes(spark, sf001):
    out = _fresh()
    edges = profiling.ehr_relational_map(spark, sf001, output_dir=out).count()
    assert spark.read.parquet(f"{out}/table_inventory").count() == 6
    assert spark.read.parquet(f"{out}/strongest_join_paths").count() == min(20, edges)


def test_ingest_validation_writes(spark, sf001):
    out = _fresh()
    counts = {(r["table_name"], r["outcome"]): r["row_count"]
              for r in ehr.ehr_ingest_validate(spark, sf001, output_dir=out).collect()}
    for table in ("patients", "encounters", "conditions", "medications", "observations"):
        total = spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).count()
        assert sum(v for (t, _), v in counts.items() if t == table) == total
        kept = spark.read.parquet(f"{out}/kept/{table}")
        assert kept.count() == counts[(table, "kept")] and {"ts", "value_num"} <= set(kept.columns)


def test_feature_build_writes(spark, sf001):
    out = _fresh()
    table = ehr.ehr_feature_build(spark, sf001, output_dir=out)
    datasets = spark.read.parquet(f"{out}/datasets")
    assert datasets.count() == table.count()
    assert {r["dataset"] for r in datasets.select("dataset").distinct().collect()} == {"DS1", "DS2"}
    text = "".join(r["value"] for r in spark.read.text(f"{out}/feature_columns.json", wholetext=True).collect())
    columns = json.loads(text)
    assert len(columns["numeric"]) == 38 and columns["one_hot"]


def test_loan_book_rows_are_kept_or_quarantined(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        if not os.path.isdir(path):
            continue
        out = _fresh()
        counts = {(r["period"], r["check"]): r["failed"] for r in credit.loan_book_validate(spark, path, output_dir=out).collect()}
        assert len(counts) == 62
        book = spark.read.parquet(os.path.join(path, "borrower_ratings.parquet"))
        kept, quarantine = spark.read.parquet(f"{out}/kept"), spark.read.parquet(f"{out}/quarantine")
        assert kept.unionByName(quarantine.drop("check")).exceptAll(book).count() == 0
        assert kept.count() + quarantine.count() == book.count()
        by_check = {r["check"]: r["count"] for r in quarantine.groupBy("check").count().collect()}
        assert by_check == {name: counts[0, name] for name in ("repeated_record", "conflicting_record")}
        assert kept.count() == kept.select("borrower_number").distinct().count()
