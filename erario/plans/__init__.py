"""Jobs and reports over bronze, silver and gold."""
