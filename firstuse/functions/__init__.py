"""Column expressions. None starts a job, and none depends on the session's time zone."""
