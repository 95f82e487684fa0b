"""Column expressions for numbers, labels, margins and vectors. All of them run in the JVM."""
