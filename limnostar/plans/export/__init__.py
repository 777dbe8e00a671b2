"""Clean and validate a wide laboratory export before it is loaded."""
