"""Column expressions for row-level screening rules."""
