"""Targets a load step writes: Spark catalog tables and JDBC tables."""
