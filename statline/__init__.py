"""statline: basketball performance and pay analytics on Spark.

The package cleans raw box-score, season-statistics, salary and payroll
tables into typed, de-duplicated Parquet tables; computes season, career,
league and team summaries and pay-efficiency measures; and trains,
evaluates and applies salary regressions that rank players by how far
their pay sits from their predicted value.

Everything is a DataFrame function; Spark plans and runs the work.
"""

__version__ = "0.1.0"
