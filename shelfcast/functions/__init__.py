"""Column expressions shared by the operators. They use only built-in Spark functions and never trigger a job."""
