"""Validate and clean source extracts, and write them to staging."""
