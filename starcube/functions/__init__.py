"""Column expressions for text parsing, CSV fields and exact decimal arithmetic."""
