"""Incident analytics: volumes, locations, episodes, units and mutual aid."""
