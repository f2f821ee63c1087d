"""Data quality checks for rows that loads would reject and for warehouse constraint violations."""
