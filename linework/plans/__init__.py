"""Jobs: each reads its input tables, runs the operators and optionally writes its outputs.

Every job function takes ``(spark, tables_dir, ...)``, where ``tables_dir``
holds the input tables as ``<name>.parquet``, and returns the result as a
DataFrame. Output locations are optional keyword arguments; when given, the
job also writes its text output, records table or quarantine there.
"""
