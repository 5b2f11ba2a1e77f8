"""Column expressions for timestamps, amounts and text. All of them run inside the JVM."""
