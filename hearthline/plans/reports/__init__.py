"""The monthly report pipeline, which builds the roster and flow metrics from an extract."""
