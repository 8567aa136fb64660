"""Turning requests for cube cells into DataFrames, and running independent steps together."""
