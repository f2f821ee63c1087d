"""A restaurant chain's star-schema warehouse, loaded and analysed with PySpark."""
