"""DataFrame-to-DataFrame operators: decoding, snapshots, analytics, checks,
catalog history, responses, archives, documents and models."""
