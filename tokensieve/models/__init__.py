"""Jobs that train models on the tables with Spark ML."""
