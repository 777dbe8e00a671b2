"""Batch jobs over laboratory exports and the star schema built from them."""
