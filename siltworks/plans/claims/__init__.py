"""Medical claims: snapshots of an extract, versioned items, a star schema and bill analysis."""
