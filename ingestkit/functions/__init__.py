"""Column expressions shared by the operators: rules, casts and path handling."""
