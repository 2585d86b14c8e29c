"""Row-level expression builders.

Except in ``markup``, functions take Spark SQL expressions (including plain column names) and return expressions for
use in ``selectExpr``, ``where``, ``expr`` or ``spark.sql``. These use only built-in functions, return null for
unparseable text, and are independent of the session time zone and ANSI mode. Expressions are strings rather than
``Column`` objects so that building a 52-column record takes one JVM call per column instead of thousands of calls.
"""
