"""End-to-end jobs composed from the operators; each takes DataFrames or a tables folder."""
