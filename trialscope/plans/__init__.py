"""Jobs: each reads the registry tables from a folder and returns a DataFrame."""
