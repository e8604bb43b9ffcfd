"""Export the marts to downstream systems as a star schema and nested documents."""
