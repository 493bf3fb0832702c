"""Column expressions that neither trigger a shuffle nor depend on the session time zone."""
