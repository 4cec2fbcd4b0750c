"""Payment lifecycle analyses: retries, approvals and settlement."""
