"""Column-expression helpers; all of them are built-in Spark expressions."""
