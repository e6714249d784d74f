"""End-to-end jobs.  Each public job takes ``(spark, tables_dir, ...)`` and
returns a DataFrame; parameters have defaults so a job can run unattended."""
