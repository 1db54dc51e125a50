"""Column expressions shared by the operators: rounding, text rules, WKT and geodesy."""
