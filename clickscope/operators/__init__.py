"""DataFrame-to-DataFrame operators over click logs, features and points."""
