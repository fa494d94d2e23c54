"""Column expressions shared by the operators.

Everything here builds JVM-side expressions (no Python UDFs), so they stay
inside whole-stage code generation.
"""
