"""Column expressions: titles, grades, white space, seeded order and vector arithmetic."""
