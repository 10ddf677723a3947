"""Inventory change tracking across exports."""
