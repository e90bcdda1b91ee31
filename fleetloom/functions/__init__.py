"""Column expressions for the business rules. All are built-ins, so rows never leave the JVM."""
