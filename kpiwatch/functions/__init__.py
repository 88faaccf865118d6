"""Column expressions and small per-task helpers shared by the operators."""
