"""Jobs that load, repair and export the warehouse."""
