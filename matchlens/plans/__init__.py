"""Jobs: functions of ``(spark, tables_dir)`` that read the input tables, wire the
operators and write what the job publishes.  Each returns a DataFrame."""
