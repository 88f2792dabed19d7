"""Jobs on the enrollment change feed: current state, version history, and restatements from late-arriving changes."""
