"""Jobs: functions of (spark, data_dir, ...) that return DataFrames, with their expected-result SQL."""
