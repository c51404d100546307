"""Column expressions shared by the models (dates, money, keys, labels)."""
