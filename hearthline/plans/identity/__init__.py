"""Entity resolution: link case numbers that belong to the same person or share a household."""
