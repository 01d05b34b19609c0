"""Column expressions for strings, type conversion and exact arithmetic. All run in the JVM."""
