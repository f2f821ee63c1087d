"""Load plans that build the nine tables from the feeds, individually or as a validated refresh."""
