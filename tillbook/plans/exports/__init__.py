"""Human-readable text exports: statements, error logs and account listings."""
