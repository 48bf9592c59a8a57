"""Reusable DataFrame operators, grouped by business area.

Each operator takes DataFrames and keyword parameters and returns a lazy
DataFrame. Operators never read files and never collect unbounded data.
"""
