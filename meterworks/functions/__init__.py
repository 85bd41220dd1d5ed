"""Column expressions shared by all operators. All run inside the JVM (no Python UDFs)."""
