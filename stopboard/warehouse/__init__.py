"""Fact, history and dimension tables derived from the raw sightings."""
