"""Reports built on the models: population risk, measurement trends and patient timelines."""
