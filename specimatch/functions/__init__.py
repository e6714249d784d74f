"""Column-level functions built only from ``pyspark.sql.functions``."""
