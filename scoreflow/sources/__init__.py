"""Reading raw tables and storing derived tables and reports."""
