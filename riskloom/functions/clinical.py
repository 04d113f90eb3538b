"""Text rules over health records: vital-sign tags for readings and chronic-disease targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vital-sign rules in order; case-insensitive substrings of the reading description; the LAST match wins.
VITAL_RULES = [
    ("weight", ["weight"]),
    ("height", ["height"]),
    ("bmi", ["body mass index", "bmi"]),
    ("dbp", ["diastolic"]),
    ("sbp", ["systolic"]),
    ("heart_rate", ["heart rate", "pulse"]),
    ("resp_rate", ["respiratory rate"]),
]
VITALS = [name for name, _ in VITAL_RULES]

# Cohort targets; a condition description matching any case-insensitive substring labels the patient.
TARGETS = {
    "has_chronic": ["hypertension", "diabetes", "obesity", "prediabetes", "anemia", "ischemic heart"],
    "has_hypertension": ["hypertension"],
    "has_diabetes": ["diabetes", "prediabetes"],
    "has_obesity": ["obesity"],
}
DEFAULT_TARGET = "has_chronic"


def _matches(text: Column, needles: list[str]) -> Column:
    lowered = F.lower(text)
    cond = F.lit(False)
    for needle in needles:
        cond = cond | lowered.contains(needle)
    return cond


def vital_of(description: Column, rules=VITAL_RULES) -> Column:
    """The vital a description measures: rules are tried last-first so the last matching rule wins."""
    expr = None
    for name, needles in reversed(rules):
        cond = _matches(description, needles)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def target_matches(description: Column, target: str) -> Column:
    """True when a condition description matches a target; unknown targets mean the composite one."""
    needles = TARGETS.get(target, TARGETS[DEFAULT_TARGET])
    return F.coalesce(_matches(description, needles), F.lit(False))
