"""Monthly and daily time series of stocks (active counts) and flows (entries and exits)."""
