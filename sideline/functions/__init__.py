"""Column expressions for game and data rules, shared by batch and streaming queries."""
