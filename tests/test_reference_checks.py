"""References between health records: a hand-made set of tables, and the whole ones against reference SQL."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom.operators import reference_checks
from riskloom.operators.reference_checks import PARENTS, REFERENCES, split_by_references
from riskloom.plans import ehr
from riskloom.plans.ehr_sql import EHR_REFERENCE_CHECK
from riskloom.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, duck, spark_rows

# Records made up for the test. Visit v2 belongs to an unknown patient, v3 occurs for two patients, v4 has none.
RECORDS = {
    "patients": [{"Id": "a"}, {"Id": "b"}],
    "payers": [{"Id": "p"}],
    "encounters": [{"Id": "v1", "PATIENT": "a", "PAYER": "p"}, {"Id": "v2", "PATIENT": "x", "PAYER": "q"},
                   {"Id": "v3", "PATIENT": "a"}, {"Id": "v3", "PATIENT": "b"}, {"Id": "v4"}],
    "conditions": [],
    "medications": [{"PATIENT": "y", "ENCOUNTER": "v9", "PAYER": "P"}, {"PATIENT": "b", "ENCOUNTER": "v1", "PAYER": "p"}],
    "observations": [{"PATIENT": "b", "ENCOUNTER": "v1"}, {"PATIENT": "b", "ENCOUNTER": "v1"}, {"PATIENT": "x", "ENCOUNTER": "v2"},
                     {"PATIENT": "b", "ENCOUNTER": "v3"}, {"PATIENT": "b", "ENCOUNTER": "v4"}, {"PATIENT": "a", "ENCOUNTER": None},
                     {"PATIENT": None, "ENCOUNTER": "v1"}, {"PATIENT": "a ", "ENCOUNTER": ""}],
}


def test_hand_made_records(spark):
    folder = tempfile.mkdtemp(prefix="references-")
    for name, rows in RECORDS.items():
        full = [tuple(row.get(f.name) for f in SCHEMAS[name].fields) for row in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    found = ehr.ehr_reference_check(spark, folder, output_dir=f"{folder}/out").collect()
    assert {(r["table_name"], r["column_name"]): tuple(r)[3:] for r in found} == {
        ("encounters", "PATIENT"): (5, 1, 1, 0), ("encounters", "PAYER"): (5, 3, 1, 0),
        ("conditions", "PATIENT"): (0, 0, 0, 0), ("conditions", "ENCOUNTER"): (0, 0, 0, 0),
        ("medications", "PATIENT"): (2, 0, 1, 0), ("medications", "ENCOUNTER"): (2, 0, 1, 1),
        ("medications", "PAYER"): (2, 0, 1, 0),
        ("observations", "PATIENT"): (8, 1, 2, 0), ("observations", "ENCOUNTER"): (8, 1, 1, 2)}
    failed = {r["PATIENT"]: r["failed_references"] for r in spark.read.parquet(f"{folder}/out/quarantine/medications").collect()}
    assert failed == {"y": ["PATIENT orphan", "ENCOUNTER orphan", "PAYER orphan"], "b": ["ENCOUNTER mismatched"]}
    assert spark.read.parquet(f"{folder}/out/quarantine/observations").count() == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_are_kept_or_quarantined(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("this folder is optional")
    out = tempfile.mkdtemp(prefix="references-") + "/out"
    found = ehr.ehr_reference_check(spark, tables, output_dir=out)
    assert_same_rows(spark_rows(found), duck(EHR_REFERENCE_CHECK, tables))
    assert {(r["column_name"], r["parent_table"]) for r in found.collect()} == set(PARENTS.items())
    for table in REFERENCES:
        rows = spark.read.parquet(f"{tables}/{table}.parquet")
        kept, broken = (spark.read.parquet(f"{out}/{part}/{table}") for part in ("kept", "quarantine"))
        together = kept.select(*rows.columns).unionAll(broken.select(*rows.columns))
        digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38, 0)"))
        assert together.agg(F.count("*"), digest).first() == rows.agg(F.count("*"), digest).first()


@pytest.mark.parametrize("most", [reference_checks.MOST_SENT, 0])
def test_rows_with_references_are_not_exchanged_for_few_faults(spark, monkeypatch, most):
    monkeypatch.setattr(reference_checks, "MOST_SENT", most)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "PATIENT string, VALUE int")
        checked = spark.createDataFrame([("a", "orphan"), ("b", None), (None, None)], "PATIENT string, fault_PATIENT string")
        kept, broken = split_by_references(rows, ("PATIENT",), checked)
        assert (kept.count(), broken.count()) == (2, 2)
        exchanged = ["Exchange hashpartitioning" in df._jdf.queryExecution().executedPlan().toString() for df in (kept, broken)]
        assert exchanged == [most == 0] * 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
