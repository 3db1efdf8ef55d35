"""Column expressions: the per-value parsing rules, written as native Spark
expressions so they run inside the JVM on every executor."""
