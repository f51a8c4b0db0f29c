"""Data quality checks on exports, loads and user tables. Each reports issues without fixing them."""
