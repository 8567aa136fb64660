"""Analytical queries on the star schema, and the reports and tables built from them."""
