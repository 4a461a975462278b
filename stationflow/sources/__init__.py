"""Raw input readers and job output tables."""
