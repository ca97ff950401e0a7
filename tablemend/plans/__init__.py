"""Ready jobs over the HR tables, each a function ``(spark, data_dir) -> DataFrame``."""
