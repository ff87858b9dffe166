"""Column expressions. All use built-in Spark SQL functions, so none starts a Python worker."""
