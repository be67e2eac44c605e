"""Sources a load step reads: Spark SQL over catalog tables, declared-schema files, JDBC queries and message streams."""
