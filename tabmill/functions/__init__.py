"""Column expressions. They work row by row and never start a job."""
