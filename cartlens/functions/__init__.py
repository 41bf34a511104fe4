"""Column functions: JVM-side expressions reused by the operators."""
