"""Column expressions: time parsing, payload parsing and text helpers.

All are built from Spark's own functions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""
