"""Geocode free-text addresses, map them to zones, and estimate duration and price per request."""
