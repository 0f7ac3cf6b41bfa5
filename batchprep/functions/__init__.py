"""Column expressions and small helpers shared by sources, operators and jobs."""
