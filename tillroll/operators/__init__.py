"""Reusable analytical operators, independent of the shop's schema.

Each takes DataFrames and column names and returns a lazy DataFrame.
"""
