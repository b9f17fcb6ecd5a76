"""Reading tables and parsing staged files."""
