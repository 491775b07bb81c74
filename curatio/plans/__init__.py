"""Named jobs per dataset. Each job is a function ``(spark, folder) -> DataFrame``."""
