"""Skew-resistant DataFrame operators shared by the jobs. Hot keys never overload a single task."""
