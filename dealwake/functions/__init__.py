"""Column expressions. Everything here runs inside the JVM and triggers no job."""
