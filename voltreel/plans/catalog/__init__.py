"""Jobs on the two catalogues, ``videos`` and ``movies``, and on their text exports."""
