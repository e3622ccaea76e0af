"""Readers for the three feeds: bulk CSV exports, folders of CSV chunks and the JSON service."""
