"""Jobs: each reads a folder of tables, runs operators and returns (and where
needed writes) its result. Every job takes the SparkSession and the folder
holding ``<table>.parquet`` files as its first two arguments."""
