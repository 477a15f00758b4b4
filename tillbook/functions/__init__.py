"""Row-level business rules as Spark SQL expressions, all of which run in the JVM.

Each function takes column names or expressions as strings and returns a SQL string for ``selectExpr``,
``where`` or ``expr``. This sends a rule to the JVM in one call, whereas building a tree of ``Column``
objects takes thousands.
"""
