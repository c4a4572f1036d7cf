"""Change data capture for a shop's orders, from the document store's change feed to the warehouse."""

__version__ = "0.1.0"
