"""Column expressions shared by the plans: time parsing, port matching, values."""
