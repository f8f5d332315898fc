"""Jobs that chain operators and persist their results to a `Store`. Each is safe to rerun."""
