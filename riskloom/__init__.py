"""riskloom: risk analytics over time on Spark.

Loan books: rating migration, default probability, expected loss and stress tests.
Health records: cleaning, patient-period features, cohort labels, classifiers across time periods,
evaluation and data profiling. Every job is a Spark DataFrame plan; results come back as tables.
"""

__version__ = "0.1.0"
