"""Jobs: functions of (spark, dataset folder) that read the tables and compose operators."""
