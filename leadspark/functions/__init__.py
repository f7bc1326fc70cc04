"""Column expressions (Column -> Column) used by the operators.

All of them are built from Spark SQL built-ins so they stay inside
whole-stage code generation; none is a Python UDF.
"""
