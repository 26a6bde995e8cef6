"""Pipeline health reports covering fetches, data quality and lineage."""
