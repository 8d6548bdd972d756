"""Named jobs: each reads the tables below a folder and returns a DataFrame."""
