"""Conformed catalogs: stores, exchange rates, geography, floor area, sales documents and shipping."""
