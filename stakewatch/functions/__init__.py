"""Column expressions shared by all plans.

Expressions are Spark SQL strings, so a whole projection reaches the JVM in one call, whereas
``Column`` operators cost several calls each.
"""
