"""DataFrame-to-DataFrame operators over the registry tables."""
