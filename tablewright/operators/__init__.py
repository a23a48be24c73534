"""DataFrame transformations that implement the core logic without publishing any output."""
