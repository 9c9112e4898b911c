"""Column expressions: text repair, number and date parsing, CSV fields, roles."""
