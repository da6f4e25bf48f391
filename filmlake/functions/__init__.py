"""Column expressions for parsing and transforming film record fields. All of them run in the JVM."""
