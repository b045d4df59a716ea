"""The warehouse models: six staging views, two customer marts and the accompanying fact tables."""
