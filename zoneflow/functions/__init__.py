"""Column expressions shared by the operators: code cleaning, dates, JSON."""
