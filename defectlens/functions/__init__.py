"""Column expressions shared by the operators: dates, labels and text.

All are compositions of ``pyspark.sql.functions``; none is a Python UDF, so
they compile into whole-stage generated code.
"""
