"""Column builders: native Spark expressions over whole tables."""
