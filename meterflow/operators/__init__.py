"""Reusable DataFrame -> DataFrame operators.

Operators take column names, so they apply to any table; only the plans know
the trip schema.
"""
