"""Column expressions shared by every job (time handling, status flags)."""
