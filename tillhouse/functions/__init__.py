"""Column expressions for source system formats and business rules. All of them run in the JVM."""
