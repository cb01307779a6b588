"""Column expressions. All use built-in Spark SQL functions, so they run in generated JVM code."""
