"""Reusable DataFrame -> DataFrame steps of the loads and analyses."""
