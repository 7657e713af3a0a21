"""Report plans: the six standard reports, further analyses, jobs and folder-level runs."""
