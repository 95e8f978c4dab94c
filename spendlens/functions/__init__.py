"""Column-level helpers: constants, validation, parsing and formatting."""
