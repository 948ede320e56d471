"""Column expressions shared by the operators. None of them use Python UDFs."""
