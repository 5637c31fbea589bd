"""Audit logic, implemented as transformations of staged DataFrames."""
