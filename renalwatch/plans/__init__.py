"""The clinical relations, one module per subject, and the whole build jobs."""
