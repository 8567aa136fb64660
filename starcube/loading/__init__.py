"""Load staged files into the star schema."""
