"""Skew-resistant DataFrame operators, parameterised by column name."""
