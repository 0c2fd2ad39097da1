"""Column expressions built from native Spark functions; none depends on the session time zone."""
