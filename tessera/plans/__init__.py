"""Jobs: each reads the tables of a data folder, runs operators and returns
the result DataFrame.  Every job takes ``(spark, data_dir)``."""
