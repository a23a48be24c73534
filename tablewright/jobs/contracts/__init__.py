"""Jobs that validate constraints and enforce contracts on write."""
