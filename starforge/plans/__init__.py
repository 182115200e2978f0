"""Star-schema builders, reports, analytics and jobs."""
