"""Column expressions shared by the operators: dump decoding and line splitting."""
