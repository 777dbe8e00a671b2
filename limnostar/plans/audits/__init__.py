"""Data quality audits of the stored star schema."""
