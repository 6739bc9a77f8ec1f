"""Column expressions shared by the operators: time parts, day part, text, coordinates."""
