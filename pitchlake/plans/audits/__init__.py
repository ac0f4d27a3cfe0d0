"""Data quality audits for staging, the warehouse and the auxiliary feeds."""
