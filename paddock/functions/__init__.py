"""Column expressions shared by the conform steps and reports."""
