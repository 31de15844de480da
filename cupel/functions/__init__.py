"""Column expressions built from native Spark functions, so they all run inside the JVM."""
