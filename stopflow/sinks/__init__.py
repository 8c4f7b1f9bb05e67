"""Table sinks with atomic loads, and text exports."""
