"""Partition definitions, routing and selection; table locators."""
