"""Raw feed and star schema definitions that drive all loads, validations and writes."""
