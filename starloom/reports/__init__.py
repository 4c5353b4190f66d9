"""Read-only reports over the star schema."""
