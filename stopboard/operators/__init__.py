"""Reusable DataFrame transformations for any keyed JSON feed. `queries` applies them to the departure tables."""
