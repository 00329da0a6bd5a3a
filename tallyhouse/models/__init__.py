"""The staging tables, the star schema and the finance marts."""
