"""Business reports. Each takes a star schema, whether stored or built on the fly, and returns a DataFrame."""
