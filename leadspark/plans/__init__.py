"""Jobs: read the tables of a folder, run operators, return the result.

Each job takes ``(spark, base_dir, **parameters)``; parameters such as the
reference date are explicit so reruns are reproducible.
"""
