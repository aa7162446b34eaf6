"""Column expressions for records, dates and amounts. All of them run inside the JVM."""
