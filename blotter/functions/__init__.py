"""Column expressions: text, numbers, dates and geometry, all evaluated in the JVM."""
