"""Row-level rules as Spark SQL expressions.

Expressions are built as SQL strings, so a rule over thirty columns needs one JVM call instead of
hundreds. Spark evaluates it with generated code either way.
"""
