"""Row-level expressions.

Most are Spark SQL strings, which can be nested inside lambdas and are sent to the JVM in a single call.
The few that SQL cannot express are NumPy kernels wrapped in an Arrow UDF.
"""
