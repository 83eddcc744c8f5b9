"""Scalar helpers that take and return Spark SQL expression strings.

Strings are used instead of ``Column`` objects because the tables are wide: every ``Column`` method
is a JVM call, whereas an entire expression string is parsed in a single call.
"""
