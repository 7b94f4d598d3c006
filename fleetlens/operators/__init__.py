"""Operators built from DataFrame primitives that stay balanced when one key holds much of the data."""
