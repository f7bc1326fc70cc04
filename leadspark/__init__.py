"""leadspark: lead-scoring analytics as Spark DataFrame jobs.

Every public operator takes DataFrames (or a SparkSession and a table
folder) and returns a lazy DataFrame, so Catalyst plans one job per report
and nothing passes through the Spark driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
