"""Models that predict top-quartile total-metals readings from location, period and point type."""
