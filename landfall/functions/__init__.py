"""Column expressions, all built from Spark functions and evaluated in the JVM."""
