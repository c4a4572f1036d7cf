"""Column expressions for JSON, timestamps, amounts, ids and deterministic random sampling."""
