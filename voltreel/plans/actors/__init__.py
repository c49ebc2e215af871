"""Jobs on ``videos_by_actor``: filmographies and the co-star graph."""

# Default actor for single-actor jobs.
FEATURED_ACTOR = "Orvane Teskilo"
