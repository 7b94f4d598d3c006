"""Column expressions shared by the jobs; all of them are built-in Spark expressions."""
