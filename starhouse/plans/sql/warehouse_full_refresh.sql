SELECT table_name, rows_stored, rows_orphaned FROM refreshed_tables
