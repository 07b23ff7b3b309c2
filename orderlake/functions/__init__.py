"""Column expressions for cleaning, typing and case-insensitive JSON access."""
