"""Jobs composed from operators: silver tables, the star schema, marts and reports."""
