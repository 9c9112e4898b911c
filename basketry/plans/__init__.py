"""Jobs: named, end-to-end plans over a folder of tables, each returning a DataFrame."""
