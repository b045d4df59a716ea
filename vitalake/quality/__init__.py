"""Data quality: declarative checks for every layer, row-level failure reports and duplicate detection."""
