"""Water-quality reports built on the star schema."""
