"""DataFrame-to-DataFrame operators, shared by batch jobs, streams and named queries."""
