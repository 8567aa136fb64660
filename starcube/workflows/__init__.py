"""Jobs that chain cleaning, loading and reporting."""
