"""Declared schemas of the operational tables and readers for them."""
