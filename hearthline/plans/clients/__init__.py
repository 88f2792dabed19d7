"""By-name lists and client-level reports."""
