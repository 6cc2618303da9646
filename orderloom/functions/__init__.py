"""Column expressions for strict type conversion, date arithmetic and exact monetary amounts."""
