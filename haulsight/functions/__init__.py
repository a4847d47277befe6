"""Shared column expressions that define each business term in one place. All of them run natively in the JVM."""
