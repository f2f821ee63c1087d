SELECT * FROM orphan_values
