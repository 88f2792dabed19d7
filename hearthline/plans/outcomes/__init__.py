"""Housing placement rates and time to housing."""
