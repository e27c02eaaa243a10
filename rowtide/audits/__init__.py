"""Data quality audits for the change log, topics, replica and source table."""
