"""Column expressions used by the mail jobs; all run inside the JVM."""
