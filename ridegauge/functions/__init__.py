"""Column expressions. They all run in the JVM."""
