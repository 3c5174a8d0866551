"""The stations as a graph. Every algorithm iterates joins and aggregates, and cuts lineage on shared storage."""
