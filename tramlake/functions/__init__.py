"""Column expressions composed of built-in Spark functions.

Every helper takes column names or SQL expressions and returns a ``Column``.
None of them uses Python UDFs or depends on the session time zone.
"""
