"""Readers for the raw tables of the ERP, the web shop and the card gateway."""
