"""Jobs over a folder of input tables, each returning a DataFrame."""
