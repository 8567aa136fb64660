"""Statistical models of price and volume."""
