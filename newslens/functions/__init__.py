"""Column expressions shared by the operators: parsers, text measures, vector math."""
