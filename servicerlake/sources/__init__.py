"""Readers for the landing-zone tables and derived listings."""
