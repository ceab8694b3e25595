"""DataFrame-to-DataFrame operators shared by batch, stream and what-if jobs."""
