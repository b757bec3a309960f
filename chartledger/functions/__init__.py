"""Column expressions: cleaning, calendars and number formatting.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so the expressions stay inside whole-stage code generation.
"""
