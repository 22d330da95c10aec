"""Column expressions shared by the transforms: time, rates, JSON codec."""
