"""Column-level functions: time buckets, process-log texts, date patterns and job decoding."""
