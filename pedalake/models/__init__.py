"""Warehouse models as DataFrame transformations: conformed trips, silver and the four gold marts."""
