"""Jobs over named tables: each reads a data folder and returns a DataFrame."""
