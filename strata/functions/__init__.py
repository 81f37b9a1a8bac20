"""Column expressions shared by the operators (flags, operation codes, null-safe comparison)."""
