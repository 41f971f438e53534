"""Jobs: functions of ``(spark, tables_dir)`` that read the shop's tables and run operators."""
