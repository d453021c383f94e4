"""Scalar Column functions. All but :func:`eddy.functions.numbers.java_double_text` stay inside the JVM."""
