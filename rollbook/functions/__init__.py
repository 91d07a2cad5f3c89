"""Column expressions for formatting, string comparison, sort keys and audit timestamps."""
