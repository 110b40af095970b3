"""Column expressions for dates, money and names."""
