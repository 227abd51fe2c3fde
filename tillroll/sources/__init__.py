"""Readers for the shop's raw tables."""
