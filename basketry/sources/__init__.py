"""Reading and writing tables: raw exports, raw tables and silver tables."""
