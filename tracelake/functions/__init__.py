"""Column expressions shared by the operators: text, time, JSON and the message format."""
