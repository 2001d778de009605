"""Column expressions. They run in the JVM and start no job."""
