"""Readers, writers and star schema storage."""
