"""Analytic operators over event DataFrames."""
