"""Models and metrics implemented as DataFrame transformations."""
