"""Column expressions shared by all jobs. They use Spark's built-in functions and run in the JVM."""
