"""Ready-made jobs over the toolkit's tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and composes the operators.
"""
